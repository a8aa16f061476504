WITH ranked AS (
    SELECT *, new_confirmed * 100000 / population AS per_100k,
        (row_number() OVER (PARTITION BY country, week_start ORDER BY per_100k DESC, state))::INT AS rank_no
    FROM ${state_weeks} JOIN demographics USING (country, state)
    WHERE state <> 'All' AND population > 0
), shifted AS (
    SELECT country, state, week_start + 7 AS week_start, rank_no AS previous_rank FROM ranked
)
SELECT country, week_start, rank_no, state, new_confirmed, per_100k, previous_rank
FROM ranked LEFT JOIN shifted USING (country, state, week_start)
WHERE rank_no <= 10
