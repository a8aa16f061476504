WITH usable AS (
    SELECT *, avg(new_confirmed) OVER (PARTITION BY country, state) AS overall
    FROM ${state_days}
    WHERE previous_date = report_date - 1
)
SELECT country, state, isodow(report_date)::INT AS weekday_no, count(*) AS day_count,
    count(*) FILTER (new_confirmed = 0) AS zero_days, avg(new_confirmed) AS mean_new,
    CASE WHEN overall > 0 THEN mean_new / overall END AS factor
FROM usable
GROUP BY country, state, weekday_no, overall
