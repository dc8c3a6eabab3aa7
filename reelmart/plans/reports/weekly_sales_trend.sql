SELECT week_start,
       sum(ticket_price)::DECIMAL(18, 2) AS week_sales,
       (100 * sum(sum(ticket_price)) OVER recent)::BIGINT / (100 * count(*) OVER recent) AS ma_8wk
FROM ({{dated_facts}})
WHERE sale_year = 2018
GROUP BY week_start
WINDOW recent AS (ORDER BY week_start ROWS 7 PRECEDING)
ORDER BY week_start
