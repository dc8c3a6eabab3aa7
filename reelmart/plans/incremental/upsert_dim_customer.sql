WITH records AS (SELECT * EXCLUDE (record_id, updated_at) FROM ({{newest_customer_records}})),
merged AS (
    SELECT * FROM dim_customer ANTI JOIN records USING (customer_id)
    UNION ALL
    SELECT customer_key, records.* FROM records JOIN dim_customer USING (customer_id)
)
SELECT *, 'UNCHANGED' AS merge_action FROM (FROM merged INTERSECT FROM dim_customer)
UNION ALL
SELECT *, 'UPDATED' FROM (FROM merged EXCEPT FROM dim_customer)
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM dim_customer)
           + row_number() OVER (ORDER BY customer_id),
       *, 'INSERTED'
FROM records ANTI JOIN dim_customer USING (customer_id)
