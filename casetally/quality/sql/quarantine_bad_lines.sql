SELECT line_id, file_id, file_name, reason, line_text
FROM ${parsed_lines}
WHERE status = 'accepted' AND reason IS NOT NULL
