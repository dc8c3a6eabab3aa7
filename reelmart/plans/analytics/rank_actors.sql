SELECT actor,
       sum(ticket_price)::DECIMAL(18, 2) AS total_sales,
       count(*) AS tickets_sold,
       rank() OVER (ORDER BY sum(ticket_price) DESC) AS sales_rank
FROM fact_ticket_sales
JOIN (
    SELECT DISTINCT showing_key, trim(unnest(string_split(cast_list, ',')), ' ') AS actor
    FROM dim_showing
) USING (showing_key)
WHERE actor != ''
GROUP BY actor
