-- Exact precipitation total per city and year.
SELECT city, year, CAST(SUM(CAST(round(precipitation * 10) AS BIGINT)) AS DOUBLE) / 10 AS total_precipitation
FROM clean GROUP BY city, year
