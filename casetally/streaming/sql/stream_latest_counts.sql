SELECT place_id, report_date, received_at, confirmed, deaths, recovered,
    min(report_date) OVER (PARTITION BY place_id) AS first_date
FROM global_reports
WHERE place_id IS NOT NULL AND confirmed IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY place_id
    ORDER BY report_date DESC, received_at DESC, confirmed DESC, deaths DESC NULLS LAST, recovered DESC NULLS LAST
) = 1
