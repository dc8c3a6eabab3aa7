-- Every line of the ticket feed with its fields and their typed values, null where unreadable.
SELECT line_id, file_name, line_no, raw_line, fields,
       try_cast(whole[1] AS BIGINT) AS ticket_id,
       try_cast(whole[2] AS BIGINT) AS transaction_id,
       try_cast(whole[3] AS INT) AS date_key,
       try_cast(whole[4] AS INT) AS time_key,
       try_cast(whole[5] AS BIGINT) AS customer_key,
       try_cast(whole[6] AS BIGINT) AS promotion_key,
       try_cast(whole[7] AS BIGINT) AS channel_key,
       try_cast(whole[8] AS BIGINT) AS showing_key,
       try_cast(if(abs(price) < 1000000, price, NULL) AS DECIMAL(8, 2)) AS ticket_price,
       try_cast(whole[10] AS SMALLINT) AS ticket_count
FROM (
    SELECT *,
           string_split(raw_line, chr(9)) AS fields,
           list_transform(fields, lambda field: regexp_extract(field, '^ *([+-]?[0-9]+) *$', 1))
               AS whole,
           round(try_cast(regexp_replace(
               regexp_extract(fields[9], '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1),
               '(\.[0-9]{3})[0-9]+', '\1') AS DECIMAL(18, 3)), 2) AS price
    FROM ticket_feed
)
