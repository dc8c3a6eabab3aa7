SELECT sale_year, count(*) AS fact_rows, count(DISTINCT ticket_id) AS tickets,
       sum(ticket_price)::DECIMAL(18, 2) AS total_sales
FROM (
    SELECT *, date_key // 10000 AS sale_year
    FROM fact_ticket_sales
    QUALIFY sale_year != 2018 OR fact_id = min(fact_id) OVER (PARTITION BY sale_year, ticket_id)
)
GROUP BY sale_year
