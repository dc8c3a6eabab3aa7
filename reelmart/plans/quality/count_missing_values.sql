WITH lines AS (
    SELECT list_transform(string_split(raw_line, chr(9)), lambda field: nullif(field, '\N')) AS f,
           f[1] AS ticket_id, f[2] AS transaction_id, f[3] AS date_key, f[4] AS time_key,
           f[5] AS customer_key, f[6] AS promotion_key, f[7] AS channel_key, f[8] AS showing_key,
           f[9] AS ticket_price, f[10] AS ticket_count
    FROM ticket_feed
),
filled AS (
    SELECT 'customer_feed' AS table_name, count(*) AS checked_rows,
           count(COLUMNS(['customer_id', 'name']))
    FROM customer_feed
    UNION ALL BY NAME
    SELECT 'showing_schedule' AS table_name, count(*) AS checked_rows,
           count(COLUMNS(['showing_id', 'starts_at']))
    FROM showing_schedule
    UNION ALL BY NAME
    SELECT 'baskets' AS table_name, count(*) AS checked_rows,
           count(COLUMNS(['purchased_at', 'customer_id', 'showing_id',
                          'promotion_key', 'channel_key',
                          'base_price']))
    FROM baskets
    UNION ALL BY NAME
    SELECT 'ticket_feed' AS table_name, count(*) AS checked_rows, count(COLUMNS(* EXCLUDE (f)))
    FROM lines
    WHERE len(f) = 10
)
SELECT table_name, column_name, checked_rows, checked_rows - filled_rows AS null_rows
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, checked_rows))
      INTO NAME column_name VALUE filled_rows)
