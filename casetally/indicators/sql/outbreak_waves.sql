WITH high AS (
    SELECT *, week_start - 7 * (row_number() OVER (PARTITION BY country, state ORDER BY week_start))::INT AS run
    FROM ${state_weeks} JOIN demographics USING (country, state)
    WHERE population > 0 AND new_confirmed * 1000 >= population
)
SELECT country, state, (row_number() OVER (PARTITION BY country, state ORDER BY run))::INT AS wave_no,
    min(week_start) AS first_week, max(week_start) AS last_week, sum(new_confirmed)::BIGINT AS confirmed,
    first(week_start ORDER BY new_confirmed DESC, week_start) AS peak_week, max(new_confirmed) AS peak_confirmed
FROM high
GROUP BY country, state, run
HAVING count(*) >= 2
