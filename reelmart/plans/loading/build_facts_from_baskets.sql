SELECT row_number() OVER (ORDER BY transaction_id, seat_no) AS fact_id,
       fact_id AS ticket_id,
       transaction_id,
       strftime(purchased_at, '%Y%m%d')::INT AS date_key,
       (hour(purchased_at) * 10000 + minute(purchased_at) // 5 * 500)::INT AS time_key,
       customer_key, promotion_key, channel_key, showing_key,
       price::DECIMAL(8, 2) AS ticket_price,
       1::SMALLINT AS ticket_count
FROM (
    SELECT *, unnest(prices) AS price, generate_subscripts(prices, 1) AS seat_no
    FROM ({{baskets_with_prices}})
    WHERE purchased_at IS NOT NULL AND base_price IS NOT NULL AND channel_type IS NOT NULL
)
JOIN dim_customer USING (customer_id)
JOIN dim_showing USING (showing_id)
JOIN dim_promotion USING (promotion_key)
