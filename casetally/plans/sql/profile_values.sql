-- The state profile with one row per variable, nulls included.
SELECT state, matched_country,
    unnest(['confirmed', 'deaths', 'recovered', 'population', 'urban_pct', 'rural_pct', 'hdi']) AS variable,
    unnest([confirmed, deaths, recovered, population, urban_pct, rural_pct, hdi]::DOUBLE[]) AS value
FROM ${state_profile}
