WITH held AS (
    SELECT *,
        coalesce(lead(report_date) OVER (PARTITION BY country, state ORDER BY report_date) - 1, report_date)
            AS held_until
    FROM ${daily_summary}
), days AS (
    SELECT country, report_date, sum(confirmed)::BIGINT AS summed_new FROM held GROUP BY ALL
), levels AS (
    SELECT days.country, days.report_date, count(*) AS live_series,
        sum(confirmed_cumulative)::BIGINT AS national_level, summed_new
    FROM days JOIN held ON held.country = days.country AND days.report_date BETWEEN held.report_date AND held_until
    GROUP BY ALL
)
SELECT *,
    national_level - lag(national_level, 1, 0) OVER (PARTITION BY country ORDER BY report_date) AS net_new,
    summed_new - net_new AS counted_again
FROM levels
