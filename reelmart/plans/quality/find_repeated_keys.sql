WITH keys AS (
    SELECT 'fact_ticket_sales' AS table_name, fact_id, ticket_id FROM fact_ticket_sales
    UNION ALL BY NAME
    SELECT 'dim_customer' AS table_name, customer_key, customer_id FROM dim_customer
    UNION ALL BY NAME SELECT 'dim_showing' AS table_name, showing_key, showing_id FROM dim_showing
    UNION ALL BY NAME
    SELECT 'dim_promotion' AS table_name, promotion_key, promotion_id FROM dim_promotion
    UNION ALL BY NAME SELECT 'dim_channel' AS table_name, channel_key FROM dim_channel
    UNION ALL BY NAME SELECT 'baskets' AS table_name, transaction_id FROM baskets
    UNION ALL BY NAME SELECT 'customer_feed' AS table_name, customer_id FROM customer_feed
    UNION ALL BY NAME SELECT 'showing_schedule' AS table_name, showing_id FROM showing_schedule
)
SELECT table_name, column_name, key_value, count(*) AS occurrences
FROM (UNPIVOT keys ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE key_value)
GROUP BY ALL
HAVING count(*) > 1
