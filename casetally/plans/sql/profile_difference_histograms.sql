WITH differences AS (
    SELECT variable, value - lag(value) OVER (PARTITION BY variable ORDER BY state, matched_country) AS x
    FROM ${profile_values}
    QUALIFY x IS NOT NULL
), bins AS (
    SELECT variable, unnest(range(50))::INT AS bin, lo, hi
    FROM (
        SELECT variable, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM differences GROUP BY variable
    )
)
SELECT variable, bin, lo + bin * (hi - lo) / 50 AS lower_edge, lo + (bin + 1) * (hi - lo) / 50 AS upper_edge,
    count(*) FILTER (least(floor((x - lo) * 50 / (hi - lo)), 49) = bin) AS frequency
FROM bins JOIN differences USING (variable)
GROUP BY ALL
