SELECT cinema_city, customer_key,
       sum(ticket_price)::DECIMAL(18, 2) AS total_sales,
       rank() OVER city AS sales_rank,
       dense_rank() OVER city AS dense_sales_rank
FROM fact_ticket_sales JOIN dim_showing USING (showing_key)
GROUP BY cinema_city, customer_key
WINDOW city AS (PARTITION BY cinema_city ORDER BY sum(ticket_price) DESC)
