SELECT row_number() OVER (ORDER BY cinema_city NULLS LAST, sales_rank, cinema_name NULLS LAST)::INT
           AS position,
       *
FROM ({{cinema_sales_rank}})
ORDER BY position
LIMIT 25
