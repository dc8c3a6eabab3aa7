-- The last loadable line of each ticket.
SELECT * EXCLUDE (file_name, line_no, raw_line, fields, reason)
FROM ({{checked_lines}})
WHERE reason IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY ticket_id)
