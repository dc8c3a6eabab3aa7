SELECT fact_id, ticket_id,
       row_number() OVER (ORDER BY date_key, time_key, transaction_id, ticket_id, fact_id)
           AS new_key
FROM fact_ticket_sales
