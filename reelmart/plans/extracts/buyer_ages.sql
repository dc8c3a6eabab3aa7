SELECT fact_id, purchase_date, dob, year(age(purchase_date, dob))::INT AS age
FROM ({{dated_facts}}) JOIN dim_customer USING (customer_key)
