-- Each distinct basket with its price and the list of its tickets' prices.
SELECT *,
       list_transform(seat_offsets,
                      lambda seat: round(greatest(basket_price + coalesce(seat, 0), 10), 2))
           AS prices
FROM (
    SELECT *,
           ((base_price + coalesce(CASE WHEN channel_type = 'ONLINE' THEN online_adjustment END, 0))
            * coalesce(CASE WHEN promotion_key != 1 THEN promo_factor END, 1))::DECIMAL(12, 4)
               AS basket_price
    FROM (SELECT DISTINCT * FROM baskets) LEFT JOIN dim_channel USING (channel_key)
)
