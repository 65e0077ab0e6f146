-- City days with two or more clean rows: copies, distinct measure versions, load span.
SELECT city, date, CAST(COUNT(*) AS BIGINT) AS copies,
       CAST(COUNT(DISTINCT (temp_avg, temp_max, temp_min, humidity, precipitation, wind_speed, pressure, weather)) AS BIGINT) AS versions,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM clean GROUP BY city, date HAVING COUNT(*) >= 2
