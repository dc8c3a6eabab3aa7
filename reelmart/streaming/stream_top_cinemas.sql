SELECT sale_year, cinema_city, cinema_name, tickets_sold
FROM ({{yearly_cinema_rank}})
QUALIFY dense_rank() OVER (PARTITION BY sale_year, cinema_city ORDER BY tickets_sold DESC) <= 5
