SELECT place_id, report_date, previous_date, new_confirmed AS confirmed, days.confirmed AS confirmed_cumulative
FROM ${place_days} AS days
