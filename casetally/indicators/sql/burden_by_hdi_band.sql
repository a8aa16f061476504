WITH totals AS (
    SELECT * FROM ${state_days} QUALIFY report_date = max(report_date) OVER (PARTITION BY country, state)
), banded AS (
    SELECT *, sum(population) OVER (PARTITION BY country ORDER BY hdi, state) - population AS earlier,
        (1 + 5 * earlier // sum(population) OVER (PARTITION BY country))::INT AS band
    FROM totals JOIN demographics USING (country, state)
    WHERE state <> 'All' AND population > 0 AND hdi BETWEEN 0 AND 1
)
SELECT country, band, count(*) AS state_count,
    sum(population)::BIGINT AS population, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths,
    sum(confirmed) * 100000 / sum(population) AS confirmed_per_100k,
    sum(deaths) * 100000 / sum(population) AS deaths_per_100k
FROM banded
GROUP BY ALL
