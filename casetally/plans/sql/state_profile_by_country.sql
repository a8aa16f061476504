WITH totals AS (
    SELECT country, state, sum(COLUMNS('^(confirmed|deaths|recovered)$'))::BIGINT AS "\1"
    FROM ${reportable_summary}
    WHERE state <> 'All'
    GROUP BY ALL
)
SELECT * EXCLUDE (is_national, status) FROM totals LEFT JOIN ${load_demographics} USING (country, state)
