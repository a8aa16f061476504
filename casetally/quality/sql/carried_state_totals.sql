WITH counts AS (
    SELECT country, state, place_id, report_date AS held_from, max(confirmed) AS cases,
        lead(report_date, 1, DATE '9999-12-31') OVER (PARTITION BY country, state, place_id ORDER BY report_date)
            AS next_report
    FROM global_reports
    WHERE country IS NOT NULL AND state IS NOT NULL AND place_id IS NOT NULL AND confirmed IS NOT NULL
    GROUP BY country, state, place_id, report_date
), days AS (
    SELECT DISTINCT country, state, held_from AS report_date FROM counts
)
SELECT country, state, report_date,
    count(*) FILTER (held_from = report_date) AS places_reporting,
    count(*) AS places_known,
    (sum(cases) FILTER (held_from = report_date))::BIGINT AS confirmed_reported,
    sum(cases)::BIGINT AS confirmed_carried
FROM days JOIN counts USING (country, state)
WHERE held_from <= report_date AND report_date < next_report
GROUP BY ALL
