SELECT cinema_city, max(mean) AS max_ma_4wk
FROM (
    SELECT cinema_city,
           (100 * sum(sum(ticket_price)) OVER recent)::BIGINT / (100 * count(*) OVER recent) AS mean
    FROM ({{dated_facts}}) JOIN dim_showing USING (showing_key)
    WHERE sale_year BETWEEN 2010 AND 2018
    GROUP BY cinema_city, week_start
    WINDOW recent AS (PARTITION BY cinema_city ORDER BY week_start ROWS 3 PRECEDING)
)
GROUP BY cinema_city
ORDER BY max_ma_4wk DESC, cinema_city NULLS LAST
