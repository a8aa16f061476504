WITH reporting AS (
    SELECT country, state, count(*) AS days, max(report_date) AS last_date,
        arg_max(confirmed_cumulative, report_date) AS confirmed
    FROM ${daily_summary}
    GROUP BY ALL
)
SELECT country, state,
    CASE WHEN demographics.state IS NULL THEN 'no_demographics' WHEN days IS NULL THEN 'no_reports' ELSE 'matched' END
        AS status,
    coalesce(days, 0) AS report_days, last_date, confirmed, population
FROM reporting FULL JOIN demographics USING (country, state)
WHERE state <> 'All' AND country IN ('US', 'China', 'India')
