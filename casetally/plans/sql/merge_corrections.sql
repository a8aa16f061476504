WITH outcomes AS (
    SELECT *, bool_or(withdrawn) OVER (PARTITION BY country, state, report_date) AS deleted_once
    FROM ${correction_history}
    QUALIFY valid_to IS NULL
), days AS (
    SELECT country, state, report_date,
        coalesce(outcomes.confirmed, if(deleted_once, 0, confirmed_cumulative), 0) AS confirmed,
        coalesce(outcomes.deaths, if(deleted_once, 0, deaths_cumulative), 0) AS deaths,
        coalesce(outcomes.recovered, if(deleted_once, 0, recovered_cumulative), 0) AS recovered,
        correction_id IS NOT NULL AS corrected
    FROM ${daily_summary} FULL JOIN outcomes USING (country, state, report_date)
    WHERE withdrawn IS NOT true
)
SELECT country, state, report_date,
    confirmed - lag(confirmed, 1, 0) OVER series AS confirmed,
    deaths - lag(deaths, 1, 0) OVER series AS deaths,
    recovered - lag(recovered, 1, 0) OVER series AS recovered,
    confirmed AS confirmed_cumulative, deaths AS deaths_cumulative, recovered AS recovered_cumulative, corrected
FROM days
WINDOW series AS (PARTITION BY country, state ORDER BY report_date)
