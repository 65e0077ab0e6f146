-- Yearly mean humidity per city (half-even tenth) with changes between rounded yearly values.
WITH y AS (
  SELECT city, year, (t - r) // n + CASE WHEN 2 * r > n THEN 1 WHEN 2 * r < n THEN 0 ELSE abs(((t - r) // n) % 2) END AS t
  FROM (SELECT *, ((t % n) + n) % n AS r FROM (
    SELECT city, year, SUM(CAST(round(humidity * 10) AS BIGINT)) AS t, COUNT(humidity) AS n FROM clean WHERE year IS NOT NULL GROUP BY city, year))
), c AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY city ORDER BY year), 0) AS ch FROM y)
SELECT city,
       list(struct_pack(year := year, avg_humidity := CAST(t AS DOUBLE) / 10, humidity_change := CAST(ch AS DOUBLE) / 10) ORDER BY year) AS trend,
       CAST(arg_max(t, year) - arg_min(t, year) AS DOUBLE) / 10 AS total_change,
       CAST(arg_min(t, year) AS DOUBLE) / 10 AS start_humidity,
       CAST(arg_max(t, year) AS DOUBLE) / 10 AS end_humidity
FROM c GROUP BY city
