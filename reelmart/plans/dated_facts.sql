-- The facts whose date_key is a real day, with that day, its year and the Monday of its week.
SELECT *, year(purchase_date)::INT AS sale_year,
       date_trunc('week', purchase_date)::DATE AS week_start
FROM (
    SELECT *, try(make_date(date_key // 10000, date_key // 100 % 100, date_key % 100))
           AS purchase_date
    FROM fact_ticket_sales
    WHERE date_key BETWEEN 10101 AND 99991231
)
WHERE purchase_date IS NOT NULL
