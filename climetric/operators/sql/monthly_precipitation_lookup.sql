-- Monthly precipitation totals of the default city in the default year.
SELECT city, year, month, CAST(SUM(CAST(round(precipitation * 10) AS BIGINT)) AS DOUBLE) / 10 AS precipitation
FROM clean WHERE city = '霁澜' AND year = 2024 GROUP BY city, year, month
