SELECT showing_key,
       sum(ticket_price)::DECIMAL(18, 2) AS total_sales,
       count(*) AS tickets_sold,
       rank() OVER league AS sales_rank,
       dense_rank() OVER league AS dense_sales_rank
FROM fact_ticket_sales
GROUP BY showing_key
WINDOW league AS (ORDER BY sum(ticket_price) DESC)
