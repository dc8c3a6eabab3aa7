SELECT showing_key, showing_date, hall_size,
       sum(ticket_count)::BIGINT AS seats_sold,
       count(*) FILTER (date_key > strftime(showing_date, '%Y%m%d')::INT) AS late_tickets
FROM fact_ticket_sales JOIN dim_showing USING (showing_key)
GROUP BY ALL
HAVING late_tickets > 0 OR hall_size BETWEEN 1 AND seats_sold - 1
