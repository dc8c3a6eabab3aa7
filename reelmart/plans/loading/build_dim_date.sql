SELECT strftime(full_date, '%Y%m%d')::INT AS date_key,
       full_date,
       day(full_date)::SMALLINT AS day_of_month,
       month(full_date)::SMALLINT AS month_num,
       monthname(full_date) AS month_name,
       quarter(full_date)::SMALLINT AS quarter_num,
       year(full_date)::SMALLINT AS year_num,
       isodow(full_date) IN (5, 6) AS is_weekend,
       date_trunc('week', full_date)::DATE AS week_start_date,
       isoyear(full_date)::SMALLINT AS iso_year,
       week(full_date)::SMALLINT AS iso_week
FROM (
    SELECT unnest(generate_series(make_date(min(sale_year), 1, 1),
                                  make_date(max(sale_year), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS full_date
    FROM ({{dated_facts}})
)
