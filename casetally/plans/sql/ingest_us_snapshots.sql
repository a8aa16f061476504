SELECT report_date, country, state, confirmed, deaths, recovered
FROM ${file_rows}
WHERE feed = 'us' AND status = 'accepted'
