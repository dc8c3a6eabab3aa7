SELECT row_number() OVER (ORDER BY customer_id) AS customer_key,
       customer_id, name, dob, gender, address
FROM ({{newest_customer_records}})
