-- The parsed lines with the first reason, if any, why each cannot be loaded.
SELECT *,
       CASE WHEN len(fields) != 10 THEN 'FIELD_COUNT'
            WHEN list_contains(fields, '\N') THEN 'NULL_VALUE'
            WHEN list_count([ticket_id, transaction_id, date_key, time_key,
                             customer_key, promotion_key,
                             channel_key, showing_key, ticket_price, ticket_count]) < 10
                THEN 'BAD_VALUE'
            WHEN date_key NOT IN ({{calendar_keys}})
              OR time_key NOT IN ({{tick_keys}})
              OR customer_key NOT IN (SELECT customer_key FROM dim_customer)
              OR promotion_key NOT IN (SELECT promotion_key FROM dim_promotion)
              OR channel_key NOT IN (SELECT channel_key FROM dim_channel)
              OR showing_key NOT IN (SELECT showing_key FROM dim_showing)
                THEN 'UNKNOWN_KEY' END AS reason
FROM ({{parsed_lines}})
