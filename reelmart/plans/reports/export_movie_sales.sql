SELECT 0::BIGINT AS position, 'director_name,movie_title,total_sales,tickets_sold' AS record
UNION ALL
SELECT row_number() OVER (
           ORDER BY director_name NULLS LAST, sum(ticket_price) DESC, movie_title NULLS LAST),
       array_to_string(list_transform(
           [coalesce(director_name, ''), coalesce(movie_title, ''),
            sum(ticket_price)::VARCHAR, count(*)::VARCHAR],
           lambda field: if(regexp_matches(field, '[,"\n\r]'),
                            '"' || replace(field, '"', '""') || '"', field)), ',')
FROM fact_ticket_sales JOIN dim_showing USING (showing_key)
GROUP BY director_name, movie_title
