WITH RECURSIVE links AS (
    SELECT country, old_name, new_name FROM state_aliases
    WHERE country IS NOT NULL AND old_name <> new_name
    QUALIFY row_number() OVER (PARTITION BY country, old_name ORDER BY listed_on DESC NULLS LAST, new_name) = 1
), walks AS (
    SELECT country, old_name, new_name AS tip, [old_name] AS visited FROM links
    UNION ALL
    SELECT walks.country, walks.old_name, new_name, list_append(visited, tip)
    FROM walks JOIN links ON links.country = walks.country AND links.old_name = tip
    WHERE NOT list_contains(visited, tip)
), ends AS (
    SELECT *, list_contains(visited, tip) AS loops FROM walks
    QUALIFY row_number() OVER (PARTITION BY country, old_name ORDER BY len(visited) DESC) = 1
)
SELECT country, old_name, if(loops, NULL, tip) AS final_name, if(loops, NULL, len(visited))::INT AS hops, loops,
    (SELECT count(*) FROM global_reports WHERE country = ends.country AND state = old_name) AS report_rows
FROM ends
