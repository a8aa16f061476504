-- The global feed's cumulative sums per state and day, with their increments as new_*.
WITH sums AS (
    SELECT country, state, report_date, sum(coalesce(COLUMNS('^(confirmed|deaths|recovered)$'), 0))::BIGINT AS "\1"
    FROM (SELECT DISTINCT * FROM global_reports)
    WHERE country IS NOT NULL AND state IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    lag(report_date) OVER series AS previous_date,
    confirmed - lag(confirmed, 1, 0) OVER series AS new_confirmed,
    deaths - lag(deaths, 1, 0) OVER series AS new_deaths,
    recovered - lag(recovered, 1, 0) OVER series AS new_recovered
FROM sums
WINDOW series AS (PARTITION BY country, state ORDER BY report_date)
