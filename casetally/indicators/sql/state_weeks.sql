-- Each state's new cases per week in which it reported.
SELECT country, state, date_trunc('week', report_date)::DATE AS week_start, sum(new_confirmed)::BIGINT AS new_confirmed
FROM ${state_days}
GROUP BY ALL
