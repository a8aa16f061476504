SELECT place_id, report_date, days.confirmed AS confirmed_cumulative, new_confirmed AS confirmed,
    days.confirmed - lag(days.confirmed, 1, 0) OVER (PARTITION BY place_id ORDER BY report_date) AS confirmed_bridged
FROM ${place_days} AS days LEFT JOIN ${point_verdicts} USING (place_id, report_date)
WHERE verdict IS NOT true
