SELECT sale_year, cinema_city, cinema_name,
       sum(ticket_price)::DECIMAL(18, 2) AS total_sales,
       count(*) AS tickets_sold,
       rank() OVER (PARTITION BY sale_year, cinema_city ORDER BY sum(ticket_price) DESC)
           AS sales_rank
FROM ({{dated_facts}}) JOIN dim_showing USING (showing_key)
GROUP BY sale_year, cinema_city, cinema_name
