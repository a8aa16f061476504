WITH headers AS (
    SELECT file_id, feed, report_date, column_name, min(place) AS place
    FROM (
        SELECT *, unnest(header) AS column_name, unnest(range(1, width + 1)) AS place
        FROM ${file_manifest}
        WHERE status = 'accepted'
    )
    GROUP BY ALL
)
SELECT feed, column_name, count(DISTINCT file_id) AS file_count,
    min(report_date) AS first_date, max(report_date) AS last_date,
    count(line_id) AS line_count, count(line_id) - count(cells[place]) AS missing_count,
    count(DISTINCT cells[place]) AS distinct_count, max(length(cells[place]))::INT AS max_length
FROM headers
LEFT JOIN (SELECT file_id, line_id, cells FROM ${parsed_lines} WHERE reason IS NULL) USING (file_id)
GROUP BY ALL
