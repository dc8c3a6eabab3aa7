SELECT * FROM ({{newest_customer_records}})
