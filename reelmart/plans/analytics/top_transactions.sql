SELECT row_number() OVER (ORDER BY sum(ticket_price) DESC, transaction_id)::INT AS position,
       transaction_id,
       sum(ticket_price)::DECIMAL(18, 2) AS total_sales,
       count(*) AS tickets_sold
FROM fact_ticket_sales
GROUP BY transaction_id
ORDER BY position
LIMIT 100
