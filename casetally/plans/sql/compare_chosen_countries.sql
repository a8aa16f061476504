WITH weeks AS (
    SELECT *, sum(confirmed) OVER (PARTITION BY country ORDER BY report_date RANGE INTERVAL 6 DAYS PRECEDING) AS week
    FROM ${series_of_all_countries}
), totals AS (
    SELECT country, min(report_date) AS first_date, max(report_date) AS last_date,
        sum(COLUMNS('^(confirmed|deaths|recovered)$'))::BIGINT AS "\1",
        first(report_date ORDER BY week DESC, report_date) AS peak_date, max(week)::BIGINT AS peak_confirmed_7d
    FROM weeks
    GROUP BY country
)
SELECT totals.*, population,
    CASE WHEN population > 0 THEN confirmed::DOUBLE * 100000 / population END AS confirmed_per_100k,
    CASE WHEN population > 0 THEN deaths::DOUBLE * 100000 / population END AS deaths_per_100k
FROM totals LEFT JOIN demographics ON demographics.country = totals.country AND state = 'All'
