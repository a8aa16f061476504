-- The non-blank lines of all dated files with a good layout: their cells, kept values and fault, if any.
WITH split AS (
    SELECT *,
        list_transform(
            list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                lambda cell: CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
            ),
            lambda cell: CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') THEN cell END
        ) AS cells
    FROM snapshot_lines JOIN ${file_manifest} USING (file_id)
    WHERE good_layout AND report_date IS NOT NULL AND NOT regexp_full_match(line_text, ' *')
), picked AS (
    SELECT *,
        cells[places[list_position(kept, 'Country_Region')]] AS country,
        cells[places[list_position(kept, 'Province_State')]] AS state,
        [cells[places[list_position(kept, name)]] FOR name IN ['Confirmed', 'Deaths', 'Recovered']] AS counts
    FROM split
)
SELECT *,
    CASE
        WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN 'bad_quotes'
        WHEN len(cells) > width THEN 'too_wide'
        WHEN NOT list_bool_and([regexp_full_match(cell, '-?[0-9]{1,15}(\.0+)?') FOR cell IN counts]) THEN 'bad_count'
    END AS reason,
    try_cast(split_part(counts[1], '.', 1) AS BIGINT) AS confirmed,
    try_cast(split_part(counts[2], '.', 1) AS BIGINT) AS deaths,
    try_cast(split_part(counts[3], '.', 1) AS BIGINT) AS recovered
FROM picked
