SELECT CASE grouping(year_num, quarter_num, month_num)
           WHEN 0 THEN 'MONTH' WHEN 1 THEN 'QUARTER' WHEN 3 THEN 'YEAR' ELSE 'ALL' END AS level,
       year_num, quarter_num, month_num,
       sum(ticket_price)::DECIMAL(18, 2) AS total_sales,
       count(*) AS tickets_sold,
       count(DISTINCT customer_key) AS buyers
FROM (
    SELECT *, sale_year AS year_num, quarter(purchase_date)::INT AS quarter_num,
           month(purchase_date)::INT AS month_num
    FROM ({{dated_facts}})
)
GROUP BY ROLLUP (year_num, quarter_num, month_num)
HAVING count(*) > 0
