SELECT fact_id, ticket_id, purchase_date, customer_id, gender AS buyer_gender,
       cinema_city AS city, movie_title, ticket_price
FROM fact_ticket_sales
JOIN ({{buyer_ages}}) USING (fact_id)
JOIN dim_customer USING (customer_key)
JOIN dim_channel USING (channel_key)
JOIN dim_showing USING (showing_key)
WHERE year(purchase_date) BETWEEN 2014 AND 2018
  AND channel_type = 'ONLINE' AND gender IN ('M', 'F') AND age < 40
