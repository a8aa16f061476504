WITH weeks AS ${state_weeks}, shifted AS (
    SELECT country, state, week_start + 7 AS week_start, new_confirmed AS previous_confirmed FROM weeks
)
SELECT *,
    CASE WHEN new_confirmed > 0 AND previous_confirmed > 0 THEN new_confirmed / previous_confirmed END AS growth_ratio,
    CASE WHEN growth_ratio > 1 THEN 7 * ln(2) / ln(growth_ratio) END AS doubling_days
FROM weeks LEFT JOIN shifted USING (country, state, week_start)
