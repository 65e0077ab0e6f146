-- Least-squares slope (°C per year) of each calendar month's mean temperature per city, over years.
WITH m AS (
  SELECT city, month, year, CAST(SUM(CAST(round(temp_avg * 10) AS BIGINT)) AS DOUBLE) / (COUNT(temp_avg) * 10) AS v
  FROM clean WHERE year IS NOT NULL GROUP BY city, year, month HAVING COUNT(temp_avg) > 0
)
SELECT city, month, CAST(COUNT(*) AS INTEGER) AS years, MIN(year) AS first_year, MAX(year) AS last_year,
       regr_slope(v, CAST(year AS DOUBLE)) AS slope_per_year
FROM m GROUP BY city, month HAVING COUNT(*) >= 2
