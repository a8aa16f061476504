WITH calendar AS (
    SELECT feed, unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS report_date
    FROM ${file_manifest}
    GROUP BY feed
), counts AS (
    SELECT file_id, count(*) - count(reason) AS good, count(reason) AS bad FROM ${parsed_lines} GROUP BY file_id
), files AS (
    SELECT * FROM ${file_manifest} LEFT JOIN counts USING (file_id) WHERE status NOT IN ('ignored', 'replaced')
)
SELECT feed, report_date, file_id, file_name,
    CASE WHEN status = 'accepted' THEN coalesce(good, 0) END AS good_lines,
    CASE WHEN status = 'accepted' THEN coalesce(bad, 0) END AS bad_lines,
    CASE
        WHEN file_id IS NULL THEN 'missing'
        WHEN status IN ('bad_name', 'bad_layout') THEN status
        WHEN bad_lines > 0 THEN 'bad_lines'
        WHEN good_lines = 0 THEN 'empty'
        ELSE 'ok'
    END AS verdict,
    starts_with(verdict, 'bad_') AS blocking
FROM calendar FULL JOIN files USING (feed, report_date)
