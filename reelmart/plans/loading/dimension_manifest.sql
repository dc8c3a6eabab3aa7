SELECT table_name, count(key_value) AS row_count,
       min(key_value) AS min_key, max(key_value) AS max_key
FROM unnest(['dim_date', 'dim_time', 'dim_customer', 'dim_promotion', 'dim_channel', 'dim_showing'])
    AS tables (table_name)
LEFT JOIN ({{dimension_keys}}) ON dimension = table_name
GROUP BY table_name
