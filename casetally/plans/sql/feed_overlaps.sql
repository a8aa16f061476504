WITH panel AS ${state_day_panel}
SELECT country, state, report_date, one.confirmed AS global_confirmed, other.confirmed AS us_confirmed
FROM panel AS one JOIN panel AS other USING (country, state, report_date)
WHERE one.feed = 'global' AND other.feed = 'us'
