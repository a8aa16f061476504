-- Each positioned place's new cases per month.
WITH positions AS (
    SELECT place_id, latitude, longitude FROM global_reports
    WHERE confirmed IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND NOT (latitude = 0 AND longitude = 0)
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY report_date DESC, latitude DESC, longitude DESC) = 1
)
SELECT place_id, latitude, longitude, date_trunc('month', report_date)::DATE AS month_start, sum(new_confirmed) AS cases
FROM ${place_days} JOIN positions USING (place_id)
GROUP BY ALL
