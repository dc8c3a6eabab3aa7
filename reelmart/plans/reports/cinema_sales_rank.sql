SELECT cinema_city, cinema_name,
       sum(ticket_price)::DECIMAL(18, 2) AS total_sales_2018,
       rank() OVER (PARTITION BY cinema_city ORDER BY sum(ticket_price) DESC) AS sales_rank
FROM ({{dated_facts}}) JOIN dim_showing USING (showing_key)
WHERE sale_year = 2018
GROUP BY cinema_city, cinema_name
ORDER BY cinema_city NULLS LAST, sales_rank, cinema_name NULLS LAST
