-- Builds the whole summary anew as of each quarter's end, and compares it with the one before.
WITH files AS (
    SELECT file_id,
        date_trunc('quarter', make_timestamp(epoch_us(delivered_at)))::DATE AS delivered_in,
        date_trunc('quarter', make_timestamp(epoch_us(replaced_at)))::DATE AS replaced_in
    FROM ${file_manifest}
), batches AS (
    SELECT delivered_in AS batch_start, lead(delivered_in) OVER (ORDER BY delivered_in) AS next_start
    FROM files GROUP BY delivered_in
), days AS (
    SELECT *
    FROM ${file_panels} JOIN files USING (file_id)
    JOIN batches ON delivered_in <= batch_start AND (replaced_in IS NULL OR replaced_in > batch_start)
    QUALIFY row_number() OVER (PARTITION BY batch_start, country, state, report_date ORDER BY feed = 'us' DESC) = 1
), summaries AS (
    SELECT batch_start, next_start, country, state, report_date, [
        confirmed - lag(confirmed, 1, 0) OVER series,
        deaths - lag(deaths, 1, 0) OVER series,
        recovered - lag(recovered, 1, 0) OVER series,
        confirmed, deaths, recovered
    ] AS figures
    FROM days
    WINDOW series AS (PARTITION BY batch_start, country, state ORDER BY report_date)
), earlier AS (
    SELECT next_start AS batch_start, country, state, report_date, figures AS old_figures
    FROM summaries WHERE next_start IS NOT NULL
)
SELECT batch_start, country, state, report_date,
    CASE WHEN old_figures IS NULL THEN 'insert' WHEN figures IS NULL THEN 'delete' ELSE 'update' END AS change,
    figures[1] AS confirmed, figures[2] AS deaths, figures[3] AS recovered,
    figures[4] AS confirmed_cumulative, figures[5] AS deaths_cumulative, figures[6] AS recovered_cumulative
FROM summaries FULL JOIN earlier USING (batch_start, country, state, report_date)
WHERE figures IS DISTINCT FROM old_figures
