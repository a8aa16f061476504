WITH days AS (
    SELECT * FROM global_reports
    WHERE place_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY place_id, report_date
        ORDER BY received_at DESC, last_update DESC NULLS LAST,
            confirmed DESC NULLS LAST, deaths DESC NULLS LAST, recovered DESC NULLS LAST
    ) = 1
), based AS (
    SELECT *,
        CASE WHEN lag(coalesce(confirmed, deaths, recovered)) OVER place IS NULL THEN [0, 0, 0]
            ELSE lag([confirmed, deaths, recovered]) OVER place END AS baseline
    FROM days
    WINDOW place AS (PARTITION BY place_id ORDER BY report_date)
)
SELECT place_id, report_date,
    confirmed - baseline[1] AS confirmed, deaths - baseline[2] AS deaths, recovered - baseline[3] AS recovered,
    confirmed AS confirmed_cumulative, deaths AS deaths_cumulative, recovered AS recovered_cumulative
FROM based
