SELECT CASE grouping(cinema_state, cinema_city, cinema_name)
           WHEN 0 THEN 'CINEMA' WHEN 1 THEN 'CITY' WHEN 3 THEN 'STATE' ELSE 'ALL' END AS level,
       cinema_state, cinema_city, cinema_name,
       sum(ticket_price)::DECIMAL(18, 2) AS total_sales,
       count(*) AS tickets_sold,
       count(DISTINCT transaction_id) AS tx_count
FROM fact_ticket_sales JOIN dim_showing USING (showing_key)
GROUP BY ROLLUP (cinema_state, cinema_city, cinema_name)
HAVING count(*) > 0
