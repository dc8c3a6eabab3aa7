SELECT transaction_id,
       count(*) AS fact_rows,
       count(DISTINCT ticket_id) AS tickets,
       count(DISTINCT (date_key, time_key, customer_key, promotion_key, channel_key, showing_key))
           AS key_sets,
       sum(ticket_price)::DECIMAL(18, 2) AS total_sales
FROM fact_ticket_sales
GROUP BY transaction_id
HAVING tickets > 6 OR key_sets > 1 OR fact_rows > tickets
