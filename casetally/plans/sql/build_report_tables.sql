SELECT 'trend' AS chart, country AS series, measure AS variable, report_date::VARCHAR AS point, value::DOUBLE AS amount
FROM ${country_trend_lines}
UNION ALL
SELECT 'heatmap', 'states', x, y, r FROM ${correlation_heatmap}
UNION ALL
SELECT 'histogram', 'states', variable, bin::VARCHAR, frequency FROM ${profile_difference_histograms}
