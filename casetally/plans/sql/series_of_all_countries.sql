SELECT country, report_date, sum(COLUMNS('^(confirmed|deaths|recovered)$'))::BIGINT AS "\1"
FROM ${reportable_of_all_countries}
WHERE NOT (country = 'US' AND report_date = DATE '2021-02-23')
    AND NOT (country = 'India' AND report_date = DATE '2020-06-10')
GROUP BY ALL
