-- Each place's greatest count per day, with its increment.
WITH counts AS (
    SELECT place_id, report_date, max(confirmed) AS confirmed
    FROM global_reports
    WHERE place_id IS NOT NULL AND confirmed IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(report_date) OVER place AS previous_date, confirmed - lag(confirmed, 1, 0) OVER place AS new_confirmed
FROM counts
WINDOW place AS (PARTITION BY place_id ORDER BY report_date)
