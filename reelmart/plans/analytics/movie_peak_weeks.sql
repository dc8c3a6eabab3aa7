SELECT movie_title,
       first(week_start ORDER BY mean DESC, week_start) AS peak_week,
       max(mean) AS max_ma_4wk,
       count(*) AS weeks_sold
FROM (
    SELECT movie_title, week_start,
           (100 * sum(sum(ticket_price)) OVER recent)::BIGINT / (100 * count(*) OVER recent) AS mean
    FROM ({{dated_facts}}) JOIN dim_showing USING (showing_key)
    GROUP BY movie_title, week_start
    WINDOW recent AS (PARTITION BY movie_title ORDER BY week_start ROWS 3 PRECEDING)
)
GROUP BY movie_title
