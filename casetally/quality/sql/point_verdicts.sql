-- The last decided verdict on each point.
SELECT place_id, report_date, arg_max(corrupt, review_id) AS verdict FROM point_reviews GROUP BY ALL
