WITH totals AS (
    SELECT state, sum(COLUMNS('^(confirmed|deaths|recovered)$'))::BIGINT AS "\1"
    FROM ${reportable_summary}
    WHERE state <> 'All'
    GROUP BY state
)
SELECT state, country AS matched_country, confirmed, deaths, recovered, population, urban_pct, rural_pct, hdi
FROM totals LEFT JOIN ${load_demographics} USING (state)
