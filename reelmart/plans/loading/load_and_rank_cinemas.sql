WITH fact_ticket_sales AS ({{load_fact_files}})
SELECT * FROM ({{yearly_cinema_rank}})
