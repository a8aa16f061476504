-- The US state-days of either feed, with each feed's sums.
WITH global_side AS (
    SELECT state, report_date, sum(coalesce(COLUMNS('^(confirmed|deaths|recovered)$'), 0))::BIGINT AS "global_\1"
    FROM (SELECT DISTINCT * FROM global_reports WHERE country = 'US' AND state IS NOT NULL)
    GROUP BY ALL
), us_side AS (
    SELECT state, report_date, sum(coalesce(COLUMNS('^(confirmed|deaths|recovered)$'), 0))::BIGINT AS "us_\1"
    FROM (
        SELECT DISTINCT state, report_date, confirmed, deaths, recovered
        FROM us_reports WHERE country = 'US' AND state IS NOT NULL
    )
    GROUP BY ALL
)
SELECT * FROM global_side FULL JOIN us_side USING (state, report_date)
