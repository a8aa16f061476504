WITH arrivals AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_on, unnest(range(7))::INT AS days_back
    FROM global_reports
    WHERE country IS NOT NULL
)
SELECT country, received_on - days_back AS window_start, count(*) AS row_count,
    count(*) FILTER (received_on - report_date > 1) AS late_count,
    count(*) FILTER (confirmed IS NULL) AS missing_count,
    max(received_on - report_date)::INT AS max_delay
FROM arrivals
GROUP BY ALL
