SELECT strftime(day, '%Y%m%d')::INT AS date_key
FROM generate_series(DATE '2014-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days (day)
