SELECT country, state, report_date, new_confirmed,
    median(new_confirmed::DOUBLE) OVER around AS local_median,
    mad(new_confirmed::DOUBLE) OVER around AS local_deviation,
    (new_confirmed - local_median) / greatest(local_deviation, 1) AS score
FROM ${state_days}
WINDOW around AS (
    PARTITION BY country, state ORDER BY report_date
    RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 14 DAYS FOLLOWING
)
QUALIFY count(*) OVER around >= 5 AND abs(score) > 10
