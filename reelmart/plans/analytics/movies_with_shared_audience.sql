WITH bought AS (
    SELECT DISTINCT customer_key, movie_id
    FROM fact_ticket_sales JOIN dim_showing USING (showing_key)
)
SELECT one.movie_id,
       row_number() OVER (PARTITION BY one.movie_id ORDER BY count(*) DESC, other.movie_id)::INT
           AS position,
       other.movie_id AS other_movie_id,
       count(*) AS shared_buyers
FROM bought one JOIN bought other ON one.customer_key = other.customer_key
WHERE one.movie_id != other.movie_id
GROUP BY one.movie_id, other.movie_id
HAVING count(*) >= 2
QUALIFY position <= 5
