WITH counts AS (
    SELECT country, state, report_date, place_id, max(confirmed) AS cases
    FROM global_reports
    WHERE country IS NOT NULL AND state IS NOT NULL AND place_id IS NOT NULL AND confirmed >= 0
    GROUP BY ALL
), ranked AS (
    SELECT *, count(*) OVER state_day AS n, sum(cases) OVER state_day AS total,
        row_number() OVER (state_day ORDER BY cases DESC, place_id) AS place_no,
        sum(cases) OVER (state_day ORDER BY cases DESC, place_id) AS so_far
    FROM counts
    WINDOW state_day AS (PARTITION BY country, state, report_date)
)
SELECT country, state, report_date, n AS place_count, total::BIGINT AS confirmed,
    sum((n + 1 - 2 * place_no) * cases) / (n * total) AS gini, max(cases) / total AS top_share,
    arg_min(place_id, place_no) AS top_place_id, min(place_no) FILTER (2 * so_far >= total) AS places_for_half
FROM ranked
WHERE n >= 2 AND total > 0
GROUP BY country, state, report_date, n, total
