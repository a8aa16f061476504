SELECT file_id, feed, file_name, report_date, width, count(line_id) AS line_count, status
FROM ${file_manifest} LEFT JOIN snapshot_lines USING (file_id)
GROUP BY ALL
