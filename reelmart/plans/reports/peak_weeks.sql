SELECT week_start,
       (100 * sum(week_sales) OVER recent)::BIGINT / (100 * count(*) OVER recent) AS ma_4wk
FROM ({{weekly_sales_trend}})
WINDOW recent AS (ORDER BY week_start ROWS 3 PRECEDING)
ORDER BY ma_4wk DESC, week_start
LIMIT 3
