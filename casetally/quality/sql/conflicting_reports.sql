SELECT place_id, report_date, sum(copies)::BIGINT AS row_count, count(*) AS version_count,
    min(confirmed) AS min_confirmed, max(confirmed) AS max_confirmed,
    coalesce(sum(confirmed) - max(confirmed), 0)::BIGINT AS overcount,
    count(DISTINCT [confirmed, deaths, recovered]) > 1 AS measures_differ
FROM (SELECT *, count(*) AS copies FROM global_reports WHERE place_id IS NOT NULL GROUP BY ALL)
GROUP BY place_id, report_date
HAVING count(*) > 1
