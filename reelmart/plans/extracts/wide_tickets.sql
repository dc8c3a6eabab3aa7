SELECT fact_id, transaction_id, ticket_price,
       purchase_date AS full_date, week_start AS week_start_date, time_slot,
       customer_id, gender, description AS promotion, channel_type, browser_name,
       cinema_city, cinema_name, movie_title, director_name
FROM ({{dated_facts}})
JOIN ({{build_dim_time}}) USING (time_key)
JOIN dim_customer USING (customer_key)
JOIN dim_promotion USING (promotion_key)
JOIN dim_channel USING (channel_key)
JOIN dim_showing USING (showing_key)
