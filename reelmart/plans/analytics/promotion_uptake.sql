SELECT promotion_key, description,
       count(fact_id) AS tickets_sold,
       count(DISTINCT transaction_id) AS tx_count,
       coalesce(sum(ticket_price), 0)::DECIMAL(18, 2) AS total_sales,
       count(*) FILTER (purchase_date < start_date OR purchase_date > end_date) AS outside_dates,
       sum(ticket_price)::DOUBLE / count(fact_id) AS mean_price
FROM dim_promotion LEFT JOIN ({{dated_facts}}) USING (promotion_key)
GROUP BY promotion_key, description
