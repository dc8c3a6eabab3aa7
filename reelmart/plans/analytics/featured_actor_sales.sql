SELECT sale_year, genre_name,
       coalesce(contains(cast_list, 'Velmor Quistane'), false) AS has_featured_actor,
       sum(ticket_price)::DECIMAL(18, 2) AS total_sales,
       count(*) AS tickets_sold,
       count(DISTINCT movie_id) AS movie_count
FROM ({{dated_facts}}) JOIN dim_showing USING (showing_key)
GROUP BY 1, 2, 3
