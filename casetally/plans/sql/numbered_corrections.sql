-- Each correction with a full key, once, with its place among those of its key.
SELECT *,
    row_number() OVER (PARTITION BY country, state, report_date ORDER BY issued_at, correction_id)::INT AS version_no
FROM (SELECT DISTINCT * FROM corrections)
WHERE country IS NOT NULL AND state IS NOT NULL AND report_date IS NOT NULL
