WITH once AS (
    SELECT country, state, report_date, confirmed, deaths, recovered, max(tested) AS tested
    FROM us_reports
    WHERE country IS NOT NULL AND state IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT country, state, report_date, sum(confirmed)::BIGINT AS cases, sum(tested)::BIGINT AS tests
    FROM once
    GROUP BY ALL
    HAVING count(confirmed + tested) = count(*)
), week_ends AS (
    SELECT country, state, date_trunc('week', report_date)::DATE AS week_start,
        arg_max(cases, report_date) AS cases, arg_max(tests, report_date) AS tests, max(report_date) AS last_day
    FROM days
    GROUP BY ALL
)
SELECT country, state, week_start,
    cases - lag(cases, 1, 0) OVER series AS new_confirmed,
    tests - lag(tests, 1, 0) OVER series AS new_tested,
    (last_day - lag(last_day) OVER series)::INT AS days_covered,
    days_covered IS NULL AS is_backlog,
    CASE WHEN NOT is_backlog AND new_tested > 0 AND new_confirmed BETWEEN 0 AND new_tested
        THEN new_confirmed / new_tested END AS positivity
FROM week_ends
WINDOW series AS (PARTITION BY country, state ORDER BY week_start)
