SELECT gender, movie_title, count(*) AS tickets_sold
FROM ({{dated_facts}}) JOIN dim_customer USING (customer_key) JOIN dim_showing USING (showing_key)
WHERE sale_year = 2018 AND gender IN ('M', 'F')
GROUP BY gender, movie_title
QUALIFY dense_rank() OVER (PARTITION BY gender ORDER BY count(*) DESC) <= 10
ORDER BY gender, tickets_sold DESC, movie_title NULLS LAST
