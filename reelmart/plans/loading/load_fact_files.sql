WITH lines AS ({{checked_lines}})
SELECT row_number() OVER (ORDER BY line_id) AS fact_id,
       * EXCLUDE (line_id, file_name, line_no, raw_line, fields, reason)
FROM lines
WHERE file_name NOT IN (SELECT file_name FROM lines WHERE reason IS NOT NULL)
