SELECT (minute // 60 * 10000 + minute % 60 * 100)::INT AS time_key
FROM range(0, 1440, 5) AS minutes (minute)
