SELECT CASE WHEN regexp_matches(showing_time, '^(0[6-9]|1[01])') THEN 'MORNING'
            WHEN regexp_matches(showing_time, '^1[2-7]') THEN 'AFTERNOON'
            ELSE 'NIGHT' END AS showing_time_slot,
       CASE WHEN hall_size <= 80 THEN 'SMALL' WHEN hall_size <= 180 THEN 'MID' ELSE 'LARGE' END
           AS hall_size_category,
       isodow(showing_date) IN (5, 6) AS showing_is_weekend,
       count(*) AS showings,
       sum(hall_size)::BIGINT AS seats,
       coalesce(sum(tickets), 0)::BIGINT AS tickets_sold,
       coalesce(sum(sales), 0)::DECIMAL(18, 2) AS total_sales,
       tickets_sold / seats AS occupancy
FROM dim_showing
LEFT JOIN (
    SELECT showing_key, count(*) AS tickets, sum(ticket_price) AS sales
    FROM fact_ticket_sales
    GROUP BY showing_key
) USING (showing_key)
WHERE hall_size > 0
GROUP BY 1, 2, 3
