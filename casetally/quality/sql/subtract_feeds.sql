SELECT state, report_date,
    CASE WHEN global_confirmed IS NULL THEN 'us' WHEN us_confirmed IS NULL THEN 'global' ELSE 'both' END AS found_in,
    us_confirmed - global_confirmed AS confirmed_diff,
    us_deaths - global_deaths AS deaths_diff,
    us_recovered - global_recovered AS recovered_diff
FROM ${us_figures_by_feed}
