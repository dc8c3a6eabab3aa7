SELECT *, rank() OVER (PARTITION BY age_group, gender ORDER BY tickets_sold DESC) AS genre_rank
FROM (
    SELECT CASE WHEN age IS NULL THEN 'UNKNOWN' WHEN age < 40 THEN 'UNDER_40' ELSE 'FROM_40' END
               AS age_group,
           gender, genre_name, count(*) AS tickets_sold
    FROM fact_ticket_sales
    JOIN ({{buyer_ages}}) USING (fact_id)
    JOIN dim_customer USING (customer_key)
    JOIN dim_showing USING (showing_key)
    GROUP BY ALL
)
