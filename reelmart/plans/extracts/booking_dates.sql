SELECT fact_id, purchase_date,
       (showing_date - purchase_date)::INT AS lead_days,
       (1 + floor((showing_date - movie_release_date) / 7))::INT AS run_week,
       movie_release_date + 7 * (run_week - 1) AS run_week_start
FROM ({{dated_facts}}) JOIN dim_showing USING (showing_key)
