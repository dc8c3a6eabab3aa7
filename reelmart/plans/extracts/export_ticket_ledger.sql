SELECT row_number() OVER (ORDER BY cinema_city NULLS LAST, movie_release_date DESC NULLS FIRST,
                                   ticket_price DESC, fact_id) AS position,
       cinema_city, movie_release_date, ticket_price, fact_id
FROM fact_ticket_sales JOIN dim_showing USING (showing_key)
