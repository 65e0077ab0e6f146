-- Mean surface pressure per city and calendar month, half-even tenth.
SELECT city, month,
       CAST((t - r) // n + CASE WHEN 2 * r > n THEN 1 WHEN 2 * r < n THEN 0 ELSE abs(((t - r) // n) % 2) END AS DOUBLE) / 10 AS mean_value
FROM (SELECT *, ((t % n) + n) % n AS r FROM (
  SELECT city, month, SUM(CAST(round(pressure * 10) AS BIGINT)) AS t, COUNT(pressure) AS n FROM clean GROUP BY city, month))
