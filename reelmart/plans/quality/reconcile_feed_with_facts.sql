WITH line AS (SELECT * EXCLUDE (line_id) FROM ({{last_ticket_lines}})),
fact AS (
    SELECT * EXCLUDE (fact_id)
    FROM fact_ticket_sales
    QUALIFY fact_id = max(fact_id) OVER (PARTITION BY ticket_id)
)
SELECT coalesce(fact.date_key, line.date_key) // 100 AS sale_month,
       CASE WHEN fact.ticket_id IS NULL THEN 'FEED_ONLY'
            WHEN line.ticket_id IS NULL THEN 'FACT_ONLY'
            WHEN line = fact THEN 'SAME'
            ELSE 'CHANGED' END AS status,
       count(*) AS tickets,
       coalesce(sum(line.ticket_price), 0)::DECIMAL(18, 2) AS feed_sales,
       coalesce(sum(fact.ticket_price), 0)::DECIMAL(18, 2) AS fact_sales
FROM line FULL JOIN fact ON line.ticket_id = fact.ticket_id
GROUP BY 1, 2
