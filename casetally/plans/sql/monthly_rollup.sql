SELECT ['state', 'country', 'world'][1 + grouping(country) + grouping(state)] AS area_level,
    country, state, coalesce(month, 'total') AS period,
    count(DISTINCT (country, state)) AS series_count,
    sum(COLUMNS('^(confirmed|deaths|recovered)$'))::BIGINT AS "\1"
FROM (SELECT *, strftime(report_date, '%Y-%m') AS month FROM ${daily_summary})
GROUP BY ROLLUP (country, state), ROLLUP (month)
HAVING count(*) > 0
