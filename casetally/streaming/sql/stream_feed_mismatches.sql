SELECT state, report_date, global_confirmed, us_confirmed
FROM ${us_figures_by_feed}
WHERE 100 * abs(global_confirmed - us_confirmed) > abs(us_confirmed)
