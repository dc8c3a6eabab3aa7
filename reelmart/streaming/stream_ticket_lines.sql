SELECT DISTINCT * EXCLUDE (line_id, file_name, line_no, raw_line, fields, reason)
FROM ({{checked_lines}})
WHERE reason IS NULL
