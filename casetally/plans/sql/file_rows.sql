-- The good lines of each readable file, repeats counting once.
SELECT DISTINCT file_id, feed, report_date, status, country, state, confirmed, deaths, recovered,
    CASE WHEN feed = 'global'
        THEN [cells[place] FOR place IN range(1, width + 1) IF NOT list_contains(places, place)]
    END AS other_cells
FROM ${parsed_lines}
WHERE reason IS NULL
