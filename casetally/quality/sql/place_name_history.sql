WITH days AS (
    SELECT place_id, report_date, country, state, county
    FROM global_reports
    WHERE place_id IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY place_id, report_date ORDER BY received_at DESC, country DESC, state DESC, county DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT *, [country, state, county] IS DISTINCT FROM
        lag([country, state, county]) OVER (PARTITION BY place_id ORDER BY report_date) AS is_new
    FROM days
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY place_id ORDER BY report_date)::INT AS version_no FROM changes
)
SELECT place_id, version_no, country, state, county, min(report_date) AS valid_from,
    lead(min(report_date)) OVER (PARTITION BY place_id ORDER BY version_no) AS valid_to,
    max(report_date) AS last_seen, count(*) AS report_days
FROM numbered
GROUP BY place_id, version_no, country, state, county
