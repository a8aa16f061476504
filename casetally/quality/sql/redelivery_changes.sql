WITH files AS ${file_manifest}, pairs AS (
    SELECT earlier.file_id AS old_file_id, later.file_id AS new_file_id, feed, report_date
    FROM files AS earlier JOIN files AS later USING (feed, report_date)
    WHERE earlier.status = 'replaced' AND earlier.good_layout AND later.status = 'accepted'
), sums AS (
    SELECT file_id, country, state,
        [sum(coalesce(confirmed, 0)), sum(coalesce(deaths, 0)), sum(coalesce(recovered, 0))]::BIGINT[] AS figures
    FROM ${file_rows}
    WHERE country IS NOT NULL AND state IS NOT NULL
    GROUP BY ALL
)
SELECT old_file_id, feed, report_date, country, state,
    CASE WHEN earlier.figures IS NULL THEN 'added' WHEN later.figures IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    coalesce(later.figures[1], 0) - coalesce(earlier.figures[1], 0) AS confirmed_delta,
    coalesce(later.figures[2], 0) - coalesce(earlier.figures[2], 0) AS deaths_delta,
    coalesce(later.figures[3], 0) - coalesce(earlier.figures[3], 0) AS recovered_delta
FROM (SELECT * FROM pairs JOIN sums ON file_id = old_file_id) AS earlier
FULL JOIN (SELECT * FROM pairs JOIN sums ON file_id = new_file_id) AS later
    USING (old_file_id, feed, report_date, country, state)
WHERE earlier.figures IS DISTINCT FROM later.figures
