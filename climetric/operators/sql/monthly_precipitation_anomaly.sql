-- Monthly precipitation total minus the city's mean total for that calendar month (not rounded).
WITH m AS (SELECT city, year, month, SUM(CAST(round(precipitation * 10) AS BIGINT)) AS t FROM clean GROUP BY city, year, month),
n AS (SELECT city, month, CAST(SUM(t) AS DOUBLE) / NULLIF(COUNT(year) * 10, 0) AS normal_precipitation FROM m GROUP BY city, month)
SELECT m.city, m.year, m.month, CAST(m.t AS DOUBLE) / 10 AS precipitation, n.normal_precipitation,
       CAST(m.t AS DOUBLE) / 10 - n.normal_precipitation AS anomaly
FROM m JOIN n ON n.city = m.city AND n.month = m.month
