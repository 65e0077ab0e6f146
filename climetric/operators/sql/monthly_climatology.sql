-- Normals per city and calendar month: mean temperature and humidity, mean monthly precipitation.
WITH m AS (
  SELECT city, month,
         SUM(CAST(round(temp_avg * 10) AS BIGINT)) AS t, COUNT(temp_avg) AS tn,
         SUM(CAST(round(humidity * 10) AS BIGINT)) AS h, COUNT(humidity) AS hn,
         SUM(CAST(round(precipitation * 10) AS BIGINT)) AS p, COUNT(DISTINCT year) AS y
  FROM clean GROUP BY city, month
)
SELECT city, month,
  CAST((t - ((t % tn) + tn) % tn) // tn + CASE WHEN 2 * (((t % tn) + tn) % tn) > tn THEN 1 WHEN 2 * (((t % tn) + tn) % tn) < tn THEN 0 ELSE abs(((t - ((t % tn) + tn) % tn) // tn) % 2) END AS DOUBLE) / 10 AS avg_temp,
  CAST((h - h % hn) // hn + CASE WHEN 2 * (h % hn) > hn THEN 1 WHEN 2 * (h % hn) < hn THEN 0 ELSE ((h - h % hn) // hn) % 2 END AS DOUBLE) / 10 AS avg_humidity,
  CAST(y AS INTEGER) AS years,
  CAST((p - p % y) // y + CASE WHEN 2 * (p % y) > y THEN 1 WHEN 2 * (p % y) < y THEN 0 ELSE ((p - p % y) // y) % 2 END AS DOUBLE) / 10 AS avg_monthly_precipitation
FROM m
