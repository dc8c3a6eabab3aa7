SELECT * FROM (VALUES
    ('sales_by_purchase_slot', 1, 'year_num,is_weekend,time_slot,total_sales,tickets_sold',
     (SELECT count(DISTINCT (sale_year, isodow(purchase_date) IN (5, 6), time_slot))
      FROM ({{dated_facts}}) JOIN ({{build_dim_time}}) USING (time_key)
      WHERE sale_year BETWEEN 2014 AND 2026)),
    ('promotions_by_pay_method', 2, 'description,pay_method,total_sales',
     (SELECT count(DISTINCT (description, pay_method))
      FROM fact_ticket_sales
      JOIN dim_promotion USING (promotion_key)
      JOIN dim_channel USING (channel_key))),
    ('tickets_by_language_and_hall', 3, 'movie_language,hall_size_category,tickets_sold',
     (SELECT count(DISTINCT (movie_language, hall_size > 80, hall_size > 180))
      FROM fact_ticket_sales JOIN dim_showing USING (showing_key))),
    ('spend_by_birth_year', 4, 'birth_year,buyers,total_sales',
     (SELECT count(DISTINCT [year(dob)])
      FROM fact_ticket_sales JOIN dim_customer USING (customer_key)))
) AS manifest (report, position, header, row_count)
