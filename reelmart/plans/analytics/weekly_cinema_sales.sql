SELECT cinema_city, cinema_name, week_start,
       sum(ticket_price)::DECIMAL(18, 2) AS week_sales,
       (100 * sum(sum(ticket_price)) OVER four)::BIGINT / (100 * count(*) OVER four) AS ma_4wk,
       (100 * sum(sum(ticket_price)) OVER eight)::BIGINT / (100 * count(*) OVER eight) AS ma_8wk
FROM ({{dated_facts}}) JOIN dim_showing USING (showing_key)
GROUP BY cinema_city, cinema_name, week_start
WINDOW four AS (PARTITION BY cinema_city, cinema_name ORDER BY week_start ROWS 3 PRECEDING),
       eight AS (PARTITION BY cinema_city, cinema_name ORDER BY week_start ROWS 7 PRECEDING)
