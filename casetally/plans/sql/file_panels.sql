-- The panel rows that each readable file would supply.
WITH repaired AS (
    SELECT * REPLACE (
        CASE WHEN feed = 'global' AND country IN ('Mainland China', 'Hong Kong', 'Macau')
            THEN 'China' ELSE country END AS country,
        CASE WHEN feed = 'global' AND (
                (country = 'India' AND state IS NULL) OR (country = 'US' AND report_date <= DATE '2020-03-21'))
            THEN 'All' ELSE state END AS state
    )
    FROM ${file_rows}
)
SELECT file_id, status, feed, country, state, report_date,
    sum(coalesce(COLUMNS('^(confirmed|deaths|recovered)$'), 0))::BIGINT AS "\1"
FROM repaired
WHERE country IN ('US', 'China', 'India') AND state IS NOT NULL
    AND (feed = 'us' OR country <> 'US' OR report_date BETWEEN DATE '2020-01-22' AND DATE '2020-04-11')
GROUP BY ALL
