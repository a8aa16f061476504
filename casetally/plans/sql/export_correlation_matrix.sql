WITH numbered AS (
    SELECT *,
        list_position(['confirmed', 'deaths', 'recovered', 'population', 'urban_pct', 'rural_pct', 'hdi'], x) AS row_no
    FROM ${correlation_heatmap}
)
SELECT
    ['Confirmed', 'Deaths', 'Recovered', 'Population', 'Urban Population %', 'Rural Population %', 'HDI'][row_no]
        AS variable,
    row_no,
    max(r) FILTER (y = 'confirmed') AS confirmed,
    max(r) FILTER (y = 'deaths') AS deaths,
    max(r) FILTER (y = 'recovered') AS recovered,
    max(r) FILTER (y = 'population') AS population,
    max(r) FILTER (y = 'urban_pct') AS urban_pct,
    max(r) FILTER (y = 'rural_pct') AS rural_pct,
    max(r) FILTER (y = 'hdi') AS hdi
FROM numbered
GROUP BY row_no
