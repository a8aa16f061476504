WITH RECURSIVE hot AS (
    SELECT month_start, place_id, cases, radians(latitude) AS phi, radians(longitude) AS theta
    FROM ${positioned_months}
    WHERE cases >= 200
), links AS (
    SELECT month_start, one.place_id AS source, other.place_id AS target
    FROM hot AS one JOIN hot AS other USING (month_start)
    WHERE sin((one.phi - other.phi) / 2) ^ 2 + cos(one.phi) * cos(other.phi) * sin((one.theta - other.theta) / 2) ^ 2
        <= sin(30 / (2 * 6371)) ^ 2
), reached AS (
    SELECT month_start, place_id, place_id AS origin FROM hot
    UNION
    SELECT links.month_start, target, origin
    FROM reached JOIN links ON links.month_start = reached.month_start AND source = place_id
    WHERE origin < target
), labelled AS (
    SELECT month_start, place_id, min(origin) AS cluster_id FROM reached GROUP BY ALL
)
SELECT month_start, place_id, cluster_id, count(*) OVER members AS cluster_size,
    (sum(cases) OVER members)::BIGINT AS cluster_confirmed
FROM labelled JOIN hot USING (month_start, place_id)
WINDOW members AS (PARTITION BY month_start, cluster_id)
