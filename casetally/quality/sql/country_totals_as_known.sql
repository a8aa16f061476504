WITH cutoffs AS (
    SELECT DATE '2020-03-23' + 7 * week::INT AS cutoff_date FROM range(55) AS weeks(week)
), figures AS (
    SELECT country, place_id, cutoff_date,
        arg_max(confirmed, (report_date, received_at, confirmed)) AS final,
        arg_max(confirmed, (report_date, received_at, confirmed))
            FILTER (epoch_us(received_at) < epoch_us(cutoff_date::TIMESTAMP)) AS known
    FROM global_reports JOIN cutoffs ON report_date < cutoff_date
    WHERE country IS NOT NULL AND place_id IS NOT NULL AND confirmed IS NOT NULL
    GROUP BY ALL
)
SELECT country, cutoff_date, count(known) AS places_known, coalesce(sum(known), 0)::BIGINT AS confirmed_known,
    count(final) AS places_final, sum(final)::BIGINT AS confirmed_final
FROM figures
GROUP BY ALL
