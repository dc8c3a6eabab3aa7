SELECT date_trunc('month', received_at)::DATE AS received_month,
       count(DISTINCT file_name) AS files,
       count(*) AS line_count,
       count(reason) AS bad_lines,
       count(*) FILTER (date_diff('month', bought, received_at) > 1) AS late_tickets,
       min(bought) AS oldest_purchase
FROM ticket_feed
JOIN (
    SELECT line_id, reason,
           if(reason IS NULL, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE, NULL) AS bought
    FROM ({{checked_lines}})
) USING (line_id)
GROUP BY 1
