SELECT *, tx_count / sum(tx_count) OVER (PARTITION BY sale_year) AS tx_share
FROM (
    SELECT sale_year, channel_type, pay_method,
           count(DISTINCT transaction_id) AS tx_count,
           sum(ticket_price)::DECIMAL(18, 2) AS total_sales
    FROM ({{dated_facts}}) JOIN dim_channel USING (channel_key)
    GROUP BY ALL
)
