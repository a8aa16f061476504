SELECT country, state, report_date,
    (count(*) OVER one_week)::INT AS days_reported,
    (sum(new_confirmed) OVER one_week)::BIGINT AS confirmed_7d,
    (sum(new_deaths) OVER one_week)::BIGINT AS deaths_7d,
    (sum(new_confirmed) OVER two_weeks)::BIGINT AS confirmed_14d,
    CASE WHEN population > 0 THEN confirmed_7d * 100000 / population END AS incidence_7d
FROM ${state_days} LEFT JOIN demographics USING (country, state)
WINDOW one_week AS (PARTITION BY country, state ORDER BY report_date RANGE INTERVAL 6 DAYS PRECEDING),
    two_weeks AS (PARTITION BY country, state ORDER BY report_date RANGE INTERVAL 13 DAYS PRECEDING)
