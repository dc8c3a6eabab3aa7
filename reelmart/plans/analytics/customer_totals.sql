SELECT customer_key,
       sum(ticket_price)::DECIMAL(18, 2) AS total_sales,
       count(*) AS tickets_sold,
       count(DISTINCT transaction_id) AS tx_count,
       min(purchase_date) AS first_purchase,
       max(purchase_date) AS last_purchase,
       max(week_sales)::DECIMAL(18, 2) AS max_week_sales
FROM (
    SELECT *, sum(ticket_price) OVER (PARTITION BY customer_key, week_start) AS week_sales
    FROM ({{dated_facts}})
)
GROUP BY customer_key
