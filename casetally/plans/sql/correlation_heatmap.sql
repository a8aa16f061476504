SELECT x, y, count(a) AS pair_count, CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS r
FROM ${profile_pairs}
GROUP BY x, y
