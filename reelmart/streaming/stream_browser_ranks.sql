SELECT * FROM ({{browser_rank}})
