WITH states AS (
    SELECT *, coalesce(urban_pct BETWEEN 0 AND 100 AND rural_pct BETWEEN 0 AND 100, false) AS usable
    FROM (
        SELECT country, state, sum(confirmed) AS cases, sum(deaths) AS dead
        FROM ${reportable_summary}
        WHERE state <> 'All'
        GROUP BY ALL
    )
    LEFT JOIN demographics USING (country, state)
), parts AS (
    SELECT *, 'urban' AS area, urban_pct AS pct FROM states WHERE usable
    UNION ALL SELECT *, 'rural', rural_pct FROM states WHERE usable
    UNION ALL SELECT *, 'unknown', 100 FROM states WHERE NOT usable
)
SELECT country, area, count(*) AS state_count, sum(cases * pct / 100) AS confirmed, sum(dead * pct / 100) AS deaths
FROM parts
GROUP BY ALL
