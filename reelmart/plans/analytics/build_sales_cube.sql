SELECT coalesce(nullif(concat_ws(',',
           if(grouping(sale_year) = 0, 'sale_year', NULL),
           if(grouping(cinema_city) = 0, 'cinema_city', NULL),
           if(grouping(genre_name) = 0, 'genre_name', NULL),
           if(grouping(gender) = 0, 'gender', NULL),
           if(grouping(channel_type) = 0, 'channel_type', NULL)), ''), 'ALL') AS grouped_by,
       sale_year, cinema_city, genre_name, gender, channel_type,
       sum(ticket_price)::DECIMAL(18, 2) AS total_sales,
       count(*) AS tickets_sold,
       count(DISTINCT transaction_id) AS tx_count
FROM ({{dated_facts}})
JOIN dim_customer USING (customer_key)
JOIN dim_channel USING (channel_key)
JOIN dim_showing USING (showing_key)
GROUP BY CUBE (sale_year, cinema_city, genre_name, gender, channel_type)
HAVING count(*) > 0
