SELECT concat_ws(chr(9), ticket_id, transaction_id, date_key, time_key, customer_key, promotion_key,
                 channel_key, showing_key, regexp_replace(ticket_price::VARCHAR, '0$', ''),
                 ticket_count) AS line
FROM fact_ticket_sales
