SELECT transaction_id,
       strftime(purchased_at, '%Y%m%d')::INT AS date_key,
       day(purchased_at)::SMALLINT AS day_of_month,
       month(purchased_at)::SMALLINT AS month_num,
       monthname(purchased_at) AS month_name,
       quarter(purchased_at)::SMALLINT AS quarter_num,
       year(purchased_at)::SMALLINT AS year_num,
       isodow(purchased_at) IN (5, 6) AS is_weekend,
       date_trunc('week', purchased_at)::DATE AS week_start_date,
       isoyear(purchased_at)::SMALLINT AS iso_year,
       week(purchased_at)::SMALLINT AS iso_week,
       time_key, full_time, time_slot
FROM (SELECT DISTINCT transaction_id, purchased_at FROM baskets)
LEFT JOIN ({{build_dim_time}})
  ON hour_num = hour(purchased_at) AND minute_num = minute(purchased_at) // 5 * 5
