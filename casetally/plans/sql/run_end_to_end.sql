WITH days AS (
    SELECT * FROM ${build_panel_from_files}
    QUALIFY row_number() OVER (PARTITION BY country, state, report_date ORDER BY feed = 'us' DESC) = 1
)
SELECT country, state, report_date,
    confirmed - lag(confirmed, 1, 0) OVER series AS confirmed,
    deaths - lag(deaths, 1, 0) OVER series AS deaths,
    recovered - lag(recovered, 1, 0) OVER series AS recovered,
    confirmed AS confirmed_cumulative, deaths AS deaths_cumulative, recovered AS recovered_cumulative
FROM days
WINDOW series AS (PARTITION BY country, state ORDER BY report_date)
