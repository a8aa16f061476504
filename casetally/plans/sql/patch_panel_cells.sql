WITH updates AS (
    SELECT country, state, report_date, arg_max(COLUMNS('^(confirmed|deaths|recovered)$'), version_no) AS "new_\1"
    FROM ${numbered_corrections}
    WHERE NOT withdrawn
    GROUP BY ALL
)
SELECT feed, country, state, report_date,
    coalesce(new_confirmed, confirmed) AS confirmed,
    coalesce(new_deaths, deaths) AS deaths,
    coalesce(new_recovered, recovered) AS recovered,
    if(new_confirmed <> confirmed, 1, 0) + if(new_deaths <> deaths, 1, 0) + if(new_recovered <> recovered, 1, 0)
        AS cells_changed
FROM ${state_day_panel} LEFT JOIN updates USING (country, state, report_date)
