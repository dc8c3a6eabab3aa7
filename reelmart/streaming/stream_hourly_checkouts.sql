SELECT date_trunc('hour', purchased_at) AS window_start, cinema_city,
       count(*) AS basket_count, sum(coalesce(len(seat_offsets), 0))::BIGINT AS tickets
FROM (SELECT DISTINCT * FROM baskets) LEFT JOIN dim_showing USING (showing_id)
WHERE uploaded_at <= purchased_at + INTERVAL 24 HOUR
GROUP BY ALL
