SELECT transaction_id, basket_price,
       coalesce(len(prices), 0)::INT AS tickets,
       CASE WHEN basket_price IS NOT NULL THEN coalesce(list_sum(prices), 0) END::DECIMAL(18, 2)
           AS basket_total
FROM ({{baskets_with_prices}})
