-- Yearly mean temperatures of the default city.
SELECT city, year,
       CAST((t - r) // n + CASE WHEN 2 * r > n THEN 1 WHEN 2 * r < n THEN 0 ELSE abs(((t - r) // n) % 2) END AS DOUBLE) / 10 AS avg_temp
FROM (SELECT *, ((t % n) + n) % n AS r FROM (
  SELECT city, year, SUM(CAST(round(temp_avg * 10) AS BIGINT)) AS t, COUNT(temp_avg) AS n
  FROM clean WHERE city = '霁澜' GROUP BY city, year))
