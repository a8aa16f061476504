WITH days AS (
    SELECT *, coalesce(urban_pct BETWEEN 0 AND 100 AND rural_pct BETWEEN 0 AND 100, false) AS usable
    FROM ${reportable_summary} LEFT JOIN demographics USING (country, state)
    WHERE state <> 'All'
), parts AS (
    SELECT *, 'urban' AS area, urban_pct AS pct FROM days WHERE usable
    UNION ALL SELECT *, 'rural', rural_pct FROM days WHERE usable
    UNION ALL SELECT *, 'unknown', 100 FROM days WHERE NOT usable
)
SELECT country, report_date, area, count(*) AS state_count,
    sum(confirmed * pct / 100) AS confirmed, sum(deaths * pct / 100) AS deaths
FROM parts
GROUP BY ALL
