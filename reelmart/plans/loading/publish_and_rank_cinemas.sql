SELECT * FROM ({{yearly_cinema_rank}})
