SELECT country, state, report_date, count(*) AS report_count,
    sum(coalesce(COLUMNS('^(confirmed|deaths|recovered)$'), 0))::BIGINT AS "\1",
    max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM global_reports)
WHERE country IS NOT NULL AND state IS NOT NULL
GROUP BY ALL
