-- The keys of the six dimensions, over the default calendar.
SELECT 'dim_date' AS dimension, 'date_key' AS column_name, date_key::BIGINT AS key_value
FROM ({{calendar_keys}})
UNION ALL SELECT 'dim_time', 'time_key', time_key FROM ({{tick_keys}})
UNION ALL SELECT 'dim_customer', 'customer_key', customer_key FROM dim_customer
UNION ALL SELECT 'dim_promotion', 'promotion_key', promotion_key FROM dim_promotion
UNION ALL SELECT 'dim_channel', 'channel_key', channel_key FROM dim_channel
UNION ALL SELECT 'dim_showing', 'showing_key', showing_key FROM dim_showing
