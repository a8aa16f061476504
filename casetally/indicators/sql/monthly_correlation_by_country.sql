WITH months AS (
    SELECT country, state, date_trunc('month', report_date)::DATE AS month_start, sum(new_confirmed) AS cases
    FROM ${state_days}
    GROUP BY ALL
), long AS (
    SELECT country, month_start, cases / population AS rate,
        unnest(['urban_pct', 'hdi', 'gdp_per_head']) AS factor,
        unnest([urban_pct, hdi, gdp_ppp_billions / population]) AS value
    FROM months JOIN ${load_demographics} USING (country, state)
    WHERE state <> 'All' AND population > 0
)
SELECT country, month_start, factor, count(value) AS state_count,
    CASE WHEN count(value) >= 3 AND count(DISTINCT value) > 1 AND count(DISTINCT rate) FILTER (value IS NOT NULL) > 1
        THEN corr(rate, value) END AS correlation
FROM long
GROUP BY ALL
