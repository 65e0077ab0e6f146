-- Load span per city and rows loaded more than 30 days after its first load.
WITH f AS (SELECT city, MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at FROM clean GROUP BY city)
SELECT f.city, f.first_loaded_at, f.last_loaded_at,
       CAST((SELECT COUNT(*) FROM clean c WHERE c.city = f.city AND c.loaded_at > f.first_loaded_at + INTERVAL 720 HOUR) AS BIGINT) AS late_rows
FROM f
