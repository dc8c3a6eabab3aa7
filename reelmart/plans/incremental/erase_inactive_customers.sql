WITH accounts AS (
    SELECT *,
           customer_key IN (
               SELECT customer_key FROM fact_ticket_sales GROUP BY ALL HAVING max(date_key) < 20220101)
           AND NOT EXISTS (
               FROM baskets WHERE customer_id = c.customer_id AND purchased_at >= '2022-01-01')
           AS erased,
           (SELECT count(*) FROM customer_feed WHERE customer_id = c.customer_id) AS records
    FROM dim_customer c
)
SELECT customer_key, customer_id,
       if(erased, 'ERASED', name) AS name,
       if(erased, NULL, dob) AS dob,
       if(erased, NULL, gender) AS gender,
       if(erased, NULL, address) AS address,
       erased,
       if(erased, 0, records) AS records_left
FROM accounts
