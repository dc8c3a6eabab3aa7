WITH lines AS ({{last_ticket_lines}}),
merged AS (
    SELECT * FROM fact_ticket_sales ANTI JOIN lines USING (ticket_id)
    UNION ALL
    SELECT fact_id, lines.* EXCLUDE (line_id) FROM lines JOIN fact_ticket_sales USING (ticket_id)
)
SELECT *, 'UNCHANGED' AS merge_action FROM (FROM merged INTERSECT FROM fact_ticket_sales)
UNION ALL
SELECT *, 'UPDATED' FROM (FROM merged EXCEPT FROM fact_ticket_sales)
UNION ALL
SELECT (SELECT coalesce(max(fact_id), 0) FROM fact_ticket_sales)
           + row_number() OVER (ORDER BY line_id),
       * EXCLUDE (line_id), 'INSERTED'
FROM lines ANTI JOIN fact_ticket_sales USING (ticket_id)
