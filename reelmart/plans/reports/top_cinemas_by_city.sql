SELECT cinema_city, cinema_name, count(*) AS tickets_sold
FROM ({{dated_facts}}) JOIN dim_showing USING (showing_key)
WHERE sale_year BETWEEN 2014 AND 2018
GROUP BY cinema_city, cinema_name
QUALIFY dense_rank() OVER (PARTITION BY cinema_city ORDER BY count(*) DESC) <= 5
ORDER BY cinema_city NULLS LAST, tickets_sold DESC, cinema_name NULLS LAST
