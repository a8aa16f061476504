WITH days AS (
    SELECT place_id, report_date, max(confirmed) AS confirmed, max(deaths) AS deaths
    FROM global_reports WHERE place_id IS NOT NULL GROUP BY ALL
), rises AS (
    SELECT today.place_id, today.report_date,
        today.confirmed - earlier.confirmed AS cases, today.deaths - earlier.deaths AS deaths
    FROM days AS today
    JOIN days AS earlier ON earlier.place_id = today.place_id AND earlier.report_date = today.report_date - 7
), pairs AS (
    SELECT later.place_id, lag_days, ln(1 + greatest(earlier.cases, 0)) AS x, ln(1 + greatest(later.deaths, 0)) AS y
    FROM (SELECT *, unnest(range(29))::INT AS lag_days FROM rises) AS later
    JOIN rises AS earlier ON earlier.place_id = later.place_id AND earlier.report_date = later.report_date - lag_days
    WHERE earlier.cases IS NOT NULL AND later.deaths IS NOT NULL
)
SELECT place_id, lag_days AS best_lag, corr(x, y) AS correlation, count(*) AS pair_count
FROM pairs
GROUP BY place_id, lag_days
HAVING count(*) >= 30 AND min(x) < max(x) AND min(y) < max(y)
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY round(corr(x, y), 9) DESC, lag_days) = 1
