SELECT showing_key,
       printf('Cinema %02d', cinema_id) AS cinema_label,
       printf('Movie %04d', movie_id) AS movie_label,
       list_aggregate([cinema_name, cinema_address, cinema_state], 'string_agg', ', ') AS place
FROM dim_showing
