SELECT report_date,
    max(deaths) FILTER (country = 'US') AS us_deaths,
    max(deaths) FILTER (country = 'China') AS china_deaths,
    max(deaths) FILTER (country = 'India') AS india_deaths
FROM ${country_daily_series}
GROUP BY report_date
