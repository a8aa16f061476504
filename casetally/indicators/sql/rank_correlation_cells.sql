WITH ranked AS (
    SELECT x, y, a,
        if(a IS NULL, NULL, rank() OVER by_a + count(*) OVER by_a) AS rank_a,
        if(b IS NULL, NULL, rank() OVER by_b + count(*) OVER by_b) AS rank_b
    FROM ${profile_pairs}
    WINDOW by_a AS (PARTITION BY x, y ORDER BY a NULLS LAST), by_b AS (PARTITION BY x, y ORDER BY b NULLS LAST)
)
SELECT x, y, count(a) AS pair_count,
    CASE WHEN min(rank_a) < max(rank_a) AND min(rank_b) < max(rank_b) THEN corr(rank_a, rank_b) END AS rho
FROM ranked
GROUP BY ALL
