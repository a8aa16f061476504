WITH spells AS (
    SELECT * REPLACE (
            if(withdrawn, NULL, confirmed) AS confirmed,
            if(withdrawn, NULL, deaths) AS deaths,
            if(withdrawn, NULL, recovered) AS recovered
        ),
        lead(issued_at) OVER versions AS valid_to,
        sum(withdrawn::INT) OVER versions AS withdrawals
    FROM ${numbered_corrections}
    WINDOW versions AS (PARTITION BY country, state, report_date ORDER BY version_no)
)
SELECT correction_id, country, state, report_date, version_no, issued_at AS valid_from, valid_to, withdrawn,
    arg_max(confirmed, version_no) OVER spell AS confirmed,
    arg_max(deaths, version_no) OVER spell AS deaths,
    arg_max(recovered, version_no) OVER spell AS recovered
FROM spells
WINDOW spell AS (PARTITION BY country, state, report_date, withdrawals ORDER BY version_no)
