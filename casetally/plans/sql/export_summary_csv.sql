SELECT row_number() OVER (ORDER BY country, state, report_date) AS row_no, * FROM ${daily_summary}
