WITH sheet AS (
    SELECT country, state, population,
        CASE WHEN isfinite(COLUMNS('.*_pct|hdi|gdp.*')) THEN COLUMNS('.*_pct|hdi|gdp.*') END AS "\0"
    FROM demographics
)
SELECT *, state = 'All' AS is_national,
    CASE
        WHEN population < 1 OR urban_pct NOT BETWEEN 0 AND 100 OR rural_pct NOT BETWEEN 0 AND 100
            OR hdi NOT BETWEEN 0 AND 1 OR gdp_ppp_billions < 0 THEN 'out_of_range'
        WHEN abs(urban_pct + rural_pct - 100) > 0.05 THEN 'bad_shares'
        WHEN population + urban_pct + rural_pct + hdi + gdp_ppp_billions IS NULL THEN 'incomplete'
        ELSE 'ok'
    END AS status
FROM sheet
