WITH records AS (
    SELECT customer_id, name, dob, gender, address, NULL::TIMESTAMP AS valid_from
    FROM dim_customer
    UNION ALL
    SELECT customer_id, name,
           CASE WHEN regexp_full_match(dob, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(dob) >= '0001'
                THEN try_cast(dob AS DATE) END,
           gender, address, updated_at
    FROM customer_feed
    WHERE customer_id IS NOT NULL AND name IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY record_id DESC) = 1
),
changes AS (
    FROM (SELECT *, [name, dob::VARCHAR, gender, address] AS details FROM records)
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
),
versions AS (
    SELECT customer_id, (row_number() OVER in_order)::INT AS version, name, dob, gender, address,
           valid_from, lead(valid_from) OVER in_order AS valid_to
    FROM changes
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT versions.*, count(DISTINCT transaction_id) AS basket_count
FROM versions
LEFT JOIN baskets
  ON baskets.customer_id = versions.customer_id
 AND purchased_at >= coalesce(valid_from, '-infinity')
 AND purchased_at < coalesce(valid_to, 'infinity')
GROUP BY ALL
