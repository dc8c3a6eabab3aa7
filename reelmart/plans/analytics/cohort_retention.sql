WITH facts AS ({{dated_facts}}),
cohorts AS (
    SELECT customer_key, min(sale_year) AS cohort_year,
           count(*) OVER (PARTITION BY min(sale_year)) AS cohort_size
    FROM facts
    GROUP BY customer_key
)
SELECT cohort_year, sale_year,
       count(DISTINCT customer_key) AS buyers,
       sum(ticket_price)::DECIMAL(18, 2) AS total_sales,
       buyers / cohort_size AS retention
FROM facts JOIN cohorts USING (customer_key)
GROUP BY cohort_year, cohort_size, sale_year
