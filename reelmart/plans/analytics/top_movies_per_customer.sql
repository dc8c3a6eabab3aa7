SELECT customer_key, movie_title, count(*) AS tickets_sold
FROM fact_ticket_sales JOIN dim_showing USING (showing_key)
GROUP BY customer_key, movie_title
QUALIFY dense_rank() OVER (PARTITION BY customer_key ORDER BY count(*) DESC) <= 3
