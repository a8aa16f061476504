WITH marked AS (
    SELECT *, lead(confirmed) OVER place - confirmed AS step,
        row_number() OVER place - row_number() OVER (PARTITION BY place_id, confirmed ORDER BY report_date) AS run
    FROM ${place_days}
    WINDOW place AS (PARTITION BY place_id ORDER BY report_date)
)
SELECT place_id, min(report_date) AS run_start, max(report_date) AS run_end, count(*)::INT AS report_count,
    confirmed, max(nullif(step, 0)) AS catch_up
FROM marked
WHERE confirmed > 0
GROUP BY place_id, confirmed, run
HAVING count(*) >= 5
