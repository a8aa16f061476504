WITH increments AS (
    SELECT country, unnest(['confirmed', 'deaths', 'recovered']) AS variable,
        unnest([new_confirmed, new_deaths, new_recovered])::DOUBLE AS x
    FROM ${state_days}
), bins AS (
    SELECT country, variable, unnest(range(50))::INT AS bin, lo, hi
    FROM (
        SELECT country, variable,
            min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM increments GROUP BY ALL
    )
)
SELECT country, variable, bin, lo + bin * (hi - lo) / 50 AS lower_edge, lo + (bin + 1) * (hi - lo) / 50 AS upper_edge,
    count(*) FILTER (least(floor((x - lo) * 50 / (hi - lo)), 49) = bin) AS frequency
FROM bins JOIN increments USING (country, variable)
GROUP BY ALL
