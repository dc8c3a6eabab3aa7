WITH ranked AS ({{yearly_cinema_rank}})
SELECT now.* EXCLUDE (tickets_sold),
       (now.total_sales - earlier.total_sales)::DECIMAL(18, 2) AS sales_change,
       earlier.sales_rank - now.sales_rank AS rank_gain
FROM ranked now
LEFT JOIN ranked earlier
  ON earlier.sale_year = now.sale_year - 1
 AND earlier.cinema_city IS NOT DISTINCT FROM now.cinema_city
 AND earlier.cinema_name IS NOT DISTINCT FROM now.cinema_name
