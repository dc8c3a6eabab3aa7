WITH tickets AS (
    SELECT 'fact_ticket_sales' AS table_name, fact_id AS row_id, COLUMNS('_key$')::BIGINT
    FROM fact_ticket_sales
    UNION ALL
    SELECT 'ticket_feed', line_id, COLUMNS('_key$') FROM ({{parsed_lines}}) WHERE len(fields) = 10
)
SELECT table_name, row_id, column_name, key_value
FROM (UNPIVOT tickets ON COLUMNS('_key$') INTO NAME column_name VALUE key_value)
ANTI JOIN ({{dimension_keys}}) USING (column_name, key_value)
