SELECT country, state, report_date, confirmed, deaths, recovered, withdrawn,
    correction_id AS last_correction_id, version_no::BIGINT AS correction_count
FROM ${correction_history}
WHERE valid_to IS NULL
