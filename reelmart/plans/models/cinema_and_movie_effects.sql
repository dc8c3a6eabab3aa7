WITH RECURSIVE screenings AS (
    SELECT cinema_id, movie_id, count(*) AS tickets
    FROM fact_ticket_sales JOIN dim_showing USING (showing_key)
    WHERE cinema_id IS NOT NULL AND movie_id IS NOT NULL
    GROUP BY showing_key, cinema_id, movie_id
),
fit AS (
    SELECT *, 0 AS iteration, 1::DOUBLE AS movie_effect, 1::DOUBLE AS cinema_effect FROM screenings
    UNION ALL
    SELECT *, sum(tickets) OVER (PARTITION BY cinema_id)
                  / sum(movie_effect) OVER (PARTITION BY cinema_id)
    FROM (
        SELECT cinema_id, movie_id, tickets, iteration + 1,
               sum(tickets) OVER (PARTITION BY movie_id)
                   / sum(cinema_effect) OVER (PARTITION BY movie_id) AS movie_effect
        FROM fit
        WHERE iteration < 10
    )
)
SELECT kind, member_id, count(*) AS showings, sum(tickets)::BIGINT AS tickets_sold,
       max(effect) AS effect
FROM (
    SELECT unnest(['CINEMA', 'MOVIE']) AS kind, unnest([cinema_id, movie_id]) AS member_id,
           unnest([cinema_effect, movie_effect]) AS effect, tickets
    FROM fit
    WHERE iteration = 10
)
GROUP BY kind, member_id
