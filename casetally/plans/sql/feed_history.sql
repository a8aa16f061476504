-- Every raw row of both feeds with repaired keys, and its number among the rows that count once together.
SELECT 'global' AS feed, report_date,
    CASE WHEN country IN ('Mainland China', 'Hong Kong', 'Macau') THEN 'China' ELSE country END AS country,
    CASE WHEN (country = 'India' AND state IS NULL) OR (country = 'US' AND report_date <= DATE '2020-03-21')
        THEN 'All' ELSE state END AS state,
    county, place_id, confirmed, deaths, recovered, NULL::BIGINT AS tested,
    (country IS DISTINCT FROM 'US') OR report_date BETWEEN DATE '2020-01-22' AND DATE '2020-04-11' AS in_force,
    row_number() OVER (PARTITION BY global_reports) AS copy_no
FROM global_reports
UNION ALL
SELECT 'us', report_date, country, state, NULL, NULL, confirmed, deaths, recovered, tested, true,
    row_number() OVER (PARTITION BY report_date, country, state, confirmed, deaths, recovered)
FROM us_reports
