WITH summary AS ${daily_summary}
SELECT today.country, today.state, today.report_date, today.confirmed, today.deaths, today.recovered,
    earlier.confirmed AS confirmed_week_before,
    earlier.deaths AS deaths_week_before,
    earlier.recovered AS recovered_week_before,
    lag(today.confirmed, 7) OVER (PARTITION BY today.country, today.state ORDER BY today.report_date)
        AS confirmed_7_reports_before
FROM summary AS today
LEFT JOIN summary AS earlier
    ON earlier.country = today.country AND earlier.state = today.state AND earlier.report_date = today.report_date - 7
