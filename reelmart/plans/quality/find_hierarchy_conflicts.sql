SELECT link[1] AS parent_column, link[2] AS child_column, link[3] AS parent_value,
       count(DISTINCT link[4]) AS child_values, count(*) AS showings
FROM (
    SELECT unnest([
        ['cinema_id', 'cinema_name', cinema_id::VARCHAR, cinema_name],
        ['cinema_id', 'cinema_city', cinema_id::VARCHAR, cinema_city],
        ['cinema_city', 'cinema_state', cinema_city, cinema_state],
        ['movie_id', 'movie_title', movie_id::VARCHAR, movie_title],
        ['movie_id', 'director_name', movie_id::VARCHAR, director_name],
        ['movie_id', 'genre_name', movie_id::VARCHAR, genre_name],
        ['movie_title', 'movie_id', movie_title, movie_id::VARCHAR]
    ]) AS link
    FROM dim_showing
)
WHERE list_count(link) = 4
GROUP BY ALL
HAVING child_values > 1
