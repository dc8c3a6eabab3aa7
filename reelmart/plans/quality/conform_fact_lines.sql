SELECT * EXCLUDE (file_name, line_no, raw_line, fields, ticket_count),
       if(len(fields) = 9, 1, ticket_count)::SMALLINT AS ticket_count,
       (len(list_filter(fields, lambda field: field != '\N'))
        - list_count([ticket_id, transaction_id, date_key, time_key, customer_key, promotion_key,
                      channel_key, showing_key, ticket_price, ticket_count]))::INT AS bad_fields
FROM ({{parsed_lines}})
WHERE len(fields) IN (9, 10)
