WITH picked AS (
    SELECT feed, report_date, country, state,
        CASE WHEN feed = 'us' THEN 'us' WHEN width <= 8 THEN 'narrow' ELSE 'wide' END AS layout,
        CASE layout WHEN 'wide' THEN cells[2] END AS county,
        CASE layout WHEN 'wide' THEN cells[1] END AS code,
        CASE layout WHEN 'wide' THEN cells[5] ELSE cells[3] END AS stamp,
        CASE layout WHEN 'narrow' THEN cells[7] WHEN 'wide' THEN cells[6] ELSE cells[4] END AS north,
        CASE layout WHEN 'narrow' THEN cells[8] WHEN 'wide' THEN cells[7] ELSE cells[5] END AS east,
        CASE layout WHEN 'us' THEN cells[9] END AS tests
    FROM ${parsed_lines}
    WHERE status = 'accepted' AND reason IS NULL
)
SELECT feed, report_date, country, state, county,
    CASE WHEN code ~ '-?[0-9]{1,15}(\.0+)?' THEN split_part(code, '.', 1)::BIGINT END AS place_code,
    CASE
        WHEN stamp ~ '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d' AND stamp >= '0001' THEN try_strptime(stamp, '%Y-%m-%d %H:%M:%S')
        WHEN stamp ~ '\d\d/\d\d/\d\d \d\d:\d\d' THEN try_strptime(stamp[:6] || '20' || stamp[7:], '%m/%d/%Y %H:%M')
    END AT TIME ZONE 'UTC' AS last_update,
    CASE WHEN north ~ '-?[0-9]+(\.[0-9]+)?' THEN north::DOUBLE END AS latitude,
    CASE WHEN east ~ '-?[0-9]+(\.[0-9]+)?' THEN east::DOUBLE END AS longitude,
    CASE WHEN tests ~ '-?[0-9]{1,15}(\.0+)?' THEN split_part(tests, '.', 1)::BIGINT END AS tested,
    count(*) AS line_count
FROM picked
GROUP BY ALL
