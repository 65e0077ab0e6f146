-- Mean (half-even tenth) and largest daily temperature range per city and year.
WITH r AS (SELECT city, year, CAST(round(temp_max * 10) AS BIGINT) - CAST(round(temp_min * 10) AS BIGINT) AS x FROM clean),
a AS (SELECT city, year, SUM(x) AS t, COUNT(x) AS n, MAX(x) AS mx FROM r GROUP BY city, year)
SELECT city, year,
  CASE WHEN n > 0 THEN CAST((t - ((t % n) + n) % n) // n + CASE WHEN 2 * (((t % n) + n) % n) > n THEN 1 WHEN 2 * (((t % n) + n) % n) < n THEN 0
       ELSE abs(((t - ((t % n) + n) % n) // n) % 2) END AS DOUBLE) / 10 END AS avg_range,
  CAST(mx AS DOUBLE) / 10 AS max_range
FROM a
