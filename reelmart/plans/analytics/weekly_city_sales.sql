SELECT cinema_city, week_start,
       sum(ticket_price)::DECIMAL(18, 2) AS week_sales,
       (100 * sum(sum(ticket_price)) OVER recent)::BIGINT / (100 * count(*) OVER recent) AS ma_4wk
FROM ({{dated_facts}}) JOIN dim_showing USING (showing_key)
GROUP BY cinema_city, week_start
WINDOW recent AS (PARTITION BY cinema_city ORDER BY week_start ROWS 3 PRECEDING)
