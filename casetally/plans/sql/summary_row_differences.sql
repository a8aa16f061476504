SELECT country, state, report_date,
    confirmed_cumulative - lag(confirmed_cumulative) OVER whole AS confirmed_diff,
    deaths_cumulative - lag(deaths_cumulative) OVER whole AS deaths_diff,
    recovered_cumulative - lag(recovered_cumulative) OVER whole AS recovered_diff,
    report_date = min(report_date) OVER (PARTITION BY country, state) AS starts_series
FROM ${daily_summary}
WINDOW whole AS (ORDER BY country, state, report_date)
