SELECT transaction_id, asked, count(*)::INT AS granted,
       min(ticket_id) AS first_ticket_id, max(ticket_id) AS last_ticket_id
FROM (
    SELECT *, row_number() OVER (ORDER BY transaction_id) AS ticket_id
    FROM (
        SELECT transaction_id, len(seat_offsets)::INT AS asked, unnest(seat_offsets)
        FROM (SELECT DISTINCT * FROM baskets)
    )
    QUALIFY ticket_id <= count(*) OVER () * 9 // 10
)
GROUP BY transaction_id, asked
