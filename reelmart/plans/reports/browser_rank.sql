SELECT cinema_city, browser_name,
       count(DISTINCT transaction_id) AS tx_count,
       rank() OVER (PARTITION BY cinema_city ORDER BY count(DISTINCT transaction_id) DESC)
           AS browser_rank
FROM fact_ticket_sales JOIN dim_channel USING (channel_key) JOIN dim_showing USING (showing_key)
WHERE channel_type = 'ONLINE'
GROUP BY cinema_city, browser_name
ORDER BY cinema_city NULLS LAST, browser_rank, browser_name NULLS LAST
