SELECT channel_type, isodow(purchase_date) IN (5, 6) AS is_weekend, time_slot, hour_num,
       sum(ticket_price)::DECIMAL(18, 2) AS total_sales,
       count(*) AS tickets_sold,
       count(DISTINCT transaction_id) AS tx_count
FROM ({{dated_facts}})
JOIN ({{build_dim_time}}) USING (time_key)
JOIN dim_channel USING (channel_key)
GROUP BY 1, 2, 3, 4
