SELECT director_name, movie_title,
       sum(ticket_price)::DECIMAL(18, 2) AS total_sales,
       count(*) AS tickets_sold,
       rank() OVER (PARTITION BY director_name ORDER BY sum(ticket_price) DESC) AS movie_rank
FROM fact_ticket_sales JOIN ({{buyer_ages}}) USING (fact_id) JOIN dim_showing USING (showing_key)
WHERE age < 40
GROUP BY director_name, movie_title
ORDER BY director_name NULLS LAST, movie_rank, movie_title NULLS LAST
