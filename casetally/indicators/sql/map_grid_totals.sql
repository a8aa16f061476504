SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, month_start,
    count(*) AS place_count, sum(cases)::BIGINT AS new_confirmed
FROM ${positioned_months}
GROUP BY ALL
