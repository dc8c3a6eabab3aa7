SELECT cinema_city, week_start,
       sum(ticket_price)::DECIMAL(18, 2) AS week_sales,
       count(*) FILTER (added) AS added_tickets,
       (100 * sum(sum(ticket_price)) OVER recent)::BIGINT / (100 * count(*) OVER recent) AS ma_4wk
FROM (
    SELECT showing_key, week_start, ticket_price, false AS added FROM ({{dated_facts}})
    UNION ALL
    SELECT showing_key, date_trunc('week', try_strptime(date_key::VARCHAR, '%Y%m%d'))::DATE,
           ticket_price, true
    FROM ({{last_ticket_lines}}) ANTI JOIN fact_ticket_sales USING (ticket_id)
)
JOIN dim_showing USING (showing_key)
GROUP BY cinema_city, week_start
WINDOW recent AS (PARTITION BY cinema_city ORDER BY week_start ROWS 3 PRECEDING)
