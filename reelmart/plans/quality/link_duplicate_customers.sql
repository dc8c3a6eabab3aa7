WITH RECURSIVE details AS (
    SELECT customer_key, dob,
           nullif(translate(trim(COLUMNS(['name', 'address']), ' '),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
    FROM dim_customer
),
links AS (
    SELECT a.customer_key AS one, b.customer_key AS other
    FROM details a JOIN details b USING (name, dob)
    UNION SELECT a.customer_key, b.customer_key FROM details a JOIN details b USING (name, address)
    UNION SELECT a.customer_key, b.customer_key FROM details a JOIN details b USING (dob, address)
),
reach AS (
    SELECT customer_key, customer_key AS reached FROM dim_customer
    UNION
    SELECT customer_key, other FROM reach JOIN links ON one = reached
)
SELECT customer_key, min(reached) AS person_key, count(*) AS accounts
FROM reach
GROUP BY customer_key
