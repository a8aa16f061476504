SELECT 'global' AS feed, report_date, country, state, place_id, received_at
FROM global_reports WHERE coalesce(confirmed, deaths, recovered) IS NULL
UNION ALL
SELECT 'us', report_date, country, state, NULL, received_at
FROM us_reports WHERE coalesce(confirmed, deaths, recovered) IS NULL
