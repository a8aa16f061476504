SELECT country, state, threshold_pct, received_at AS alerted_at, report_date, confirmed
FROM us_reports JOIN (SELECT *, unnest([1, 2, 5, 10]) AS threshold_pct FROM demographics) USING (country, state)
WHERE population > 0 AND confirmed * 100 >= threshold_pct * population
QUALIFY row_number() OVER (PARTITION BY country, state, threshold_pct ORDER BY received_at, report_date, confirmed) = 1
