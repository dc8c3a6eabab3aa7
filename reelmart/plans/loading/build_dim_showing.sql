SELECT row_number() OVER (ORDER BY showing_id) AS showing_key,
       showing_id,
       starts_at::DATE AS showing_date,
       strftime(starts_at, '%H:%M:%S') AS showing_time,
       isodow(starts_at) IN (5, 6) AS showing_is_weekend,
       ['NIGHT', 'MORNING', 'AFTERNOON', 'NIGHT'][hour(starts_at) // 6 + 1] AS showing_time_slot,
       hall_id, hall_size,
       CASE WHEN hall_size <= 80 THEN 'SMALL' WHEN hall_size <= 180 THEN 'MID'
            WHEN hall_size > 180 THEN 'LARGE' END AS hall_size_category,
       entry.cinema_id, cinemas.* EXCLUDE (cinema_id),
       entry.movie_id, movies.* EXCLUDE (movie_id),
       coalesce(contains(cast_list, 'Velmor Quistane'), false) AS has_featured_actor
FROM (
    SELECT *
    FROM showing_schedule
    WHERE showing_id IS NOT NULL AND starts_at IS NOT NULL
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY showing_id)
) AS entry
LEFT JOIN cinemas ON cinemas.cinema_id = entry.cinema_id
LEFT JOIN movies ON movies.movie_id = entry.movie_id
