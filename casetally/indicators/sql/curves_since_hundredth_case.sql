WITH aligned AS (
    SELECT *,
        (report_date - min(report_date) FILTER (confirmed >= 100) OVER (PARTITION BY country, state))::INT AS days_since
    FROM ${state_days}
)
SELECT country, days_since, count(*) AS state_count,
    min(confirmed) AS min_confirmed, median(confirmed) AS median_confirmed, max(confirmed) AS max_confirmed
FROM aligned
WHERE days_since >= 0
GROUP BY ALL
