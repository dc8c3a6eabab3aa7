SELECT * FROM (VALUES
    ('q11_city_rank_cinemas_sales_2018', 1,
     'cinema_city,cinema_name,total_sales_2018,sales_rank',
     (SELECT count(*) FROM ({{cinema_sales_rank}}))),
    ('q12_director_rank_movies_sales_under40', 2,
     'director_name,movie_title,total_sales,tickets_sold,movie_rank',
     (SELECT count(*) FROM ({{director_movie_rank}}))),
    ('q13_city_rank_browsers_online_tx', 3,
     'cinema_city,browser_name,tx_count,browser_rank',
     (SELECT count(*) FROM ({{browser_rank}}))),
    ('q14_top_ten_movies_2018_by_gender', 4,
     'gender,movie_title,tickets_sold',
     (SELECT count(*) FROM ({{top_movies_by_gender}}))),
    ('q15_city_top_five_cinemas_tickets_2014_2018', 5,
     'cinema_city,cinema_name,tickets_sold',
     (SELECT count(*) FROM ({{top_cinemas_by_city}}))),
    ('q16_weekly_8wk_moving_avg_sales_2018', 6,
     'week_start,week_sales,ma_8wk',
     (SELECT count(*) FROM ({{weekly_sales_trend}}))),
    ('q17_top_three_4wk_moving_avg_sales_2018', 7,
     'week_start,ma_4wk',
     (SELECT count(*) FROM ({{peak_weeks}}))),
    ('q18_city_max_4wk_moving_avg_sales_2010_2018', 8,
     'cinema_city,max_ma_4wk',
     (SELECT count(*) FROM ({{city_peak_average}})))
) AS manifest (report, position, header, row_count)
