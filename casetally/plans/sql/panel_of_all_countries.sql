SELECT feed, country, state, report_date,
    sum(coalesce(COLUMNS('^(confirmed|deaths|recovered)$'), 0))::BIGINT AS "\1"
FROM ${feed_history}
WHERE copy_no = 1 AND in_force AND country IS NOT NULL AND state IS NOT NULL
GROUP BY ALL
