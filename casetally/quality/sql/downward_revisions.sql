WITH days AS ${place_days}
SELECT place_id, report_date, confirmed, previous_date, confirmed - new_confirmed AS previous_confirmed,
    -new_confirmed AS fall,
    (
        SELECT min(later.report_date) FROM days AS later
        WHERE later.place_id = days.place_id AND later.report_date > days.report_date
            AND later.confirmed >= days.confirmed - days.new_confirmed
    ) AS regained_on
FROM days
WHERE previous_date IS NOT NULL AND new_confirmed < 0
