SELECT feed, report_date,
    CASE
        WHEN copy_no > 1 THEN 'repeat'
        WHEN country IS NULL OR country NOT IN ('US', 'China', 'India') THEN 'other_country'
        WHEN NOT in_force THEN 'outside_cutover'
        WHEN state IS NULL THEN 'no_state'
        ELSE 'counted'
    END AS fate,
    count(*) AS row_count, sum(coalesce(confirmed, 0))::BIGINT AS confirmed
FROM ${feed_history}
GROUP BY ALL
