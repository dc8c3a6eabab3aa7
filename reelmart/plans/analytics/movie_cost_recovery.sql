SELECT movie_id, movie_title, movie_cost,
       coalesce(sum(ticket_price), 0)::DECIMAL(18, 2) AS total_sales,
       CASE WHEN movie_cost > 0 THEN total_sales::DOUBLE / movie_cost::DOUBLE END
           AS recovered_share,
       min(purchase_date) FILTER (movie_cost > 0 AND earned >= movie_cost) AS paid_off_on
FROM movies
LEFT JOIN (
    SELECT movie_id, purchase_date, ticket_price,
           sum(ticket_price) OVER (PARTITION BY movie_id ORDER BY purchase_date) AS earned
    FROM ({{dated_facts}}) JOIN dim_showing USING (showing_key)
) USING (movie_id)
GROUP BY movie_id, movie_title, movie_cost
