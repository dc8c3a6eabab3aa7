SELECT file_name,
       if(count(reason) = 0, 'LOADED', 'REJECTED') AS status,
       count(*) AS line_count,
       count(reason) AS bad_lines,
       if(bad_lines = 0, line_count, 0) AS stored_rows,
       if(bad_lines = 0, sum(stored_rows) OVER so_far - stored_rows + 1, NULL)::BIGINT
           AS first_fact_id,
       if(bad_lines = 0, sum(stored_rows) OVER so_far, NULL)::BIGINT AS last_fact_id
FROM ({{checked_lines}})
GROUP BY file_name
WINDOW so_far AS (ORDER BY min(line_id))
