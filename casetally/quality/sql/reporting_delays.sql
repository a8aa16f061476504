WITH arrivals AS (
    SELECT 'global' AS feed, country, report_date, received_at FROM global_reports
    UNION ALL
    SELECT 'us', country, report_date, received_at FROM us_reports
), delays AS (
    SELECT feed, country, (make_timestamp(epoch_us(received_at))::DATE - report_date)::INT AS delay_days,
        cume_dist() OVER (PARTITION BY feed, country ORDER BY delay_days) AS share_arrived
    FROM arrivals
    WHERE country IS NOT NULL
)
SELECT feed, country, delay_days, count(*) AS row_count, share_arrived FROM delays GROUP BY ALL
