SELECT customer_id, record_id, name,
       CASE WHEN regexp_full_match(dob, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(dob) >= '0001'
            THEN try_cast(dob AS DATE) END AS dob,
       gender, address, updated_at
FROM customer_feed
WHERE customer_id IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1
