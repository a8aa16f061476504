WITH days AS ${state_days}
SELECT today.country, today.state, today.report_date, today.confirmed - today.deaths - today.recovered AS active,
    CASE WHEN today.confirmed > 0 THEN today.deaths / today.confirmed END AS fatality,
    base.report_date AS base_date,
    CASE WHEN base.confirmed > 0 THEN today.deaths / base.confirmed END AS lagged_fatality
FROM days AS today
ASOF LEFT JOIN days AS base
    ON base.country = today.country AND base.state = today.state AND today.report_date - 14 >= base.report_date
