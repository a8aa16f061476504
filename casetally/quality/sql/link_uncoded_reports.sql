WITH folded AS (
    SELECT *, CASE WHEN country IN ('Mainland China', 'Hong Kong', 'Macau') THEN 'China' ELSE country END AS nation
    FROM global_reports
), coded AS (
    SELECT DISTINCT nation, state, county, latitude, longitude, place_id FROM folded WHERE place_id IS NOT NULL
), candidates AS (
    SELECT *,
        (
            SELECT list(DISTINCT c.place_id) FROM coded c
            WHERE c.nation = u.nation AND c.latitude = u.latitude AND c.longitude = u.longitude
                AND isfinite(c.latitude) AND isfinite(c.longitude) AND (c.latitude != 0 OR c.longitude != 0)
        ) AS by_position,
        (
            SELECT list(DISTINCT c.place_id) FROM coded c
            WHERE c.nation = u.nation AND c.state = u.state AND c.county IS NOT DISTINCT FROM u.county
        ) AS by_name,
        (
            SELECT list(DISTINCT c.place_id) FROM coded c
            WHERE c.nation = u.nation AND c.county || ' County, ' || upper(replace(c.state[:3], 'ß', 'SS')) = u.state
        ) AS by_label
    FROM folded u
    WHERE place_id IS NULL
)
SELECT report_date, country, state, county, latitude, longitude, confirmed,
    CASE 1 WHEN len(by_position) THEN by_position[1] WHEN len(by_name) THEN by_name[1]
        WHEN len(by_label) THEN by_label[1] END AS place_id,
    CASE 1 WHEN len(by_position) THEN 'position' WHEN len(by_name) THEN 'name' WHEN len(by_label) THEN 'label'
        ELSE if(coalesce(by_position, by_name, by_label) IS NULL, 'none', 'ambiguous') END AS matched_by
FROM candidates
