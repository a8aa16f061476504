SELECT place_id, report_date + 1 AS gap_start,
    coalesce(lead(report_date) OVER place - 1, (SELECT max(report_date) FROM global_reports)) AS gap_end,
    (coalesce(lead(report_date) OVER place - 1, (SELECT max(report_date) FROM global_reports)) - report_date)::INT
        AS gap_days,
    lead(report_date) OVER place IS NULL AS still_open,
    lead(confirmed) OVER place - confirmed AS jump
FROM ${place_days}
WINDOW place AS (PARTITION BY place_id ORDER BY report_date)
QUALIFY gap_days > 0
