-- Rows, distinct days and date span per city.
SELECT city, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT date) AS BIGINT) AS distinct_days,
       MIN(date) AS first_date, MAX(date) AS last_date
FROM clean GROUP BY city
