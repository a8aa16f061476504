-- For every ordered pair of profile variables, the rows that have both, and one blank row.
WITH long AS ${profile_values}, names AS (
    SELECT unnest(['confirmed', 'deaths', 'recovered', 'population', 'urban_pct', 'rural_pct', 'hdi']) AS name
)
SELECT one.variable AS x, other.variable AS y, one.value AS a, other.value AS b
FROM long AS one
JOIN long AS other ON one.state = other.state AND one.matched_country IS NOT DISTINCT FROM other.matched_country
WHERE a IS NOT NULL AND b IS NOT NULL
UNION ALL
SELECT name, unnest((SELECT list(name) FROM names)), NULL, NULL FROM names
