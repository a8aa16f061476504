SELECT report_date, country, state, confirmed, deaths, recovered
FROM ${file_rows}
WHERE feed = 'global' AND status = 'accepted'
