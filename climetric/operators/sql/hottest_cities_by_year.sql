-- Cities ranked by yearly mean temperature; rank = 1 + cities with a higher mean; rank <= 10.
WITH y AS (
  SELECT city, year,
    CAST((t - r) // n + CASE WHEN 2 * r > n THEN 1 WHEN 2 * r < n THEN 0 ELSE abs(((t - r) // n) % 2) END AS DOUBLE) / 10 AS avg_temp
  FROM (SELECT *, ((t % n) + n) % n AS r FROM (
    SELECT city, year, SUM(CAST(round(temp_avg * 10) AS BIGINT)) AS t, COUNT(temp_avg) AS n FROM clean WHERE year IS NOT NULL GROUP BY city, year))
), ranked AS (SELECT year, CAST(rank() OVER (PARTITION BY year ORDER BY avg_temp DESC) AS INTEGER) AS rank, city, avg_temp FROM y)
SELECT * FROM ranked WHERE rank <= 10
