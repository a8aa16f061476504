SELECT country, report_date,
    unnest(['confirmed', 'deaths', 'recovered']) AS measure, unnest([confirmed, deaths, recovered]) AS value
FROM ${country_daily_series}
