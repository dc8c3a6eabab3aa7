SELECT cinema_id, week_start,
       sum(ticket_price)::DECIMAL(18, 2) AS week_sales,
       list_reduce(list(sum(ticket_price)::DOUBLE)
                       OVER (PARTITION BY cinema_id ORDER BY week_start),
                   lambda smoothed, sales: 2 / 9 * sales + 7 / 9 * smoothed) AS smoothed_sales
FROM ({{dated_facts}}) JOIN dim_showing USING (showing_key)
GROUP BY cinema_id, week_start
