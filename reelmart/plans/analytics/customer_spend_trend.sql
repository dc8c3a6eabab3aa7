SELECT customer_key, transaction_id,
       min(date_key) AS date_key,
       sum(ticket_price)::DECIMAL(18, 2) AS tx_sales,
       (100 * sum(sum(ticket_price)) OVER recent)::BIGINT / (100 * count(*) OVER recent) AS ma_4tx
FROM fact_ticket_sales
GROUP BY customer_key, transaction_id
WINDOW recent AS (PARTITION BY customer_key ORDER BY min(date_key), transaction_id ROWS 3 PRECEDING)
