-- Seasonal rows of the default city.
SELECT city, year, season,
       CAST((t - r) // n + CASE WHEN 2 * r > n THEN 1 WHEN 2 * r < n THEN 0 ELSE abs(((t - r) // n) % 2) END AS DOUBLE) / 10 AS avg_temp,
       CAST(p AS DOUBLE) / 10 AS total_precipitation
FROM (
  SELECT *, ((t % n) + n) % n AS r FROM (
    SELECT city, year,
           CASE WHEN month BETWEEN 3 AND 5 THEN '春' WHEN month BETWEEN 6 AND 8 THEN '夏'
                WHEN month BETWEEN 9 AND 11 THEN '秋' ELSE '冬' END AS season,
           SUM(CAST(round(temp_avg * 10) AS BIGINT)) AS t, COUNT(temp_avg) AS n,
           SUM(CAST(round(precipitation * 10) AS BIGINT)) AS p
    FROM clean WHERE city = '霁澜' GROUP BY ALL))
