-- Daily mean temperature minus the city's all-years mean for that calendar month (unrounded).
WITH d AS (SELECT city, date, SUM(CAST(round(temp_avg * 10) AS BIGINT)) AS t, COUNT(temp_avg) AS n FROM clean GROUP BY city, date),
nm AS (SELECT city, month(date) AS m, SUM(t) AS t, SUM(n) AS n FROM d GROUP BY city, month(date))
SELECT d.city, d.date, CAST(d.t AS DOUBLE) / (d.n * 10) AS day_temp, CAST(nm.t AS DOUBLE) / (nm.n * 10) AS normal_temp,
       CAST(d.t AS DOUBLE) / (d.n * 10) - CAST(nm.t AS DOUBLE) / (nm.n * 10) AS anomaly
FROM d JOIN nm ON nm.city = d.city AND nm.m = month(d.date)
