-- Every delivered file with its date, its header cells, where its kept columns are, and its status.
WITH named AS (
    SELECT *,
        regexp_extract(file_name, '^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\.csv$', ['m', 'd', 'y']) AS spelt,
        string_split(regexp_replace(header_line, '^\x{FEFF}', ''), ',') AS header
    FROM snapshot_files
), placed AS (
    SELECT *,
        CASE WHEN spelt.y > '0000' THEN try_cast(concat_ws('-', spelt.y, spelt.m, spelt.d) AS DATE) END AS report_date,
        len(header)::INT AS width,
        CASE
            WHEN feed = 'global' AND width IN (6, 8) THEN [1, 2, 4, 5, 6]
            WHEN feed = 'global' AND width IN (12, 14) THEN [3, 4, 8, 9, 10]
            WHEN feed = 'us' AND width >= 8 THEN [1, 2, 6, 7, 8]
        END AS places,
        list_transform(list_select(header, places), lambda name:
            CASE WHEN feed = 'global' AND width <= 8 AND name IN ('Province/State', 'Country/Region')
                THEN replace(name, '/', '_') ELSE name END
        ) AS kept
    FROM named
)
SELECT file_id, feed, file_name, delivered_at, report_date, width, header, places, kept,
    coalesce(list_sort(kept) = ['Confirmed', 'Country_Region', 'Deaths', 'Province_State', 'Recovered'], false)
        AS good_layout,
    CASE
        WHEN contains(file_name, '/') OR NOT ends_with(file_name, '.csv') THEN 'ignored'
        WHEN report_date IS NULL THEN 'bad_name'
        WHEN lead(file_id) OVER deliveries IS NOT NULL THEN 'replaced'
        WHEN NOT good_layout THEN 'bad_layout'
        ELSE 'accepted'
    END AS status,
    lead(delivered_at) OVER deliveries AS replaced_at
FROM placed
WINDOW deliveries AS (PARTITION BY feed, report_date ORDER BY delivered_at, file_id)
