WITH reports AS ${place_days}, calendar AS (
    SELECT place_id, unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS day
    FROM reports GROUP BY place_id
)
SELECT calendar.place_id, day AS report_date, earlier.report_date = day AS reported,
    earlier.confirmed AS confirmed_carried,
    later.new_confirmed / coalesce(later.report_date - later.previous_date, 1) AS new_spread
FROM calendar
ASOF JOIN reports AS earlier ON earlier.place_id = calendar.place_id AND day >= earlier.report_date
ASOF JOIN reports AS later ON later.place_id = calendar.place_id AND day <= later.report_date
