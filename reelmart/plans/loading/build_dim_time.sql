SELECT time_key,
       printf('%02d:%02d:00', time_key // 10000, time_key // 100 % 100) AS full_time,
       (time_key // 10000)::SMALLINT AS hour_num,
       (time_key // 100 % 100)::SMALLINT AS minute_num,
       ['NIGHT', 'MORNING', 'AFTERNOON', 'NIGHT'][hour_num // 6 + 1] AS time_slot,
       count(fact_id) AS tickets_sold
FROM ({{tick_keys}}) LEFT JOIN fact_ticket_sales USING (time_key)
GROUP BY time_key
