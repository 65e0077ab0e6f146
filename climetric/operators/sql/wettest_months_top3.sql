-- Each city's three wettest (year, month) rows; ties share a rank.
WITH m AS (SELECT city, year, month, CAST(SUM(CAST(round(precipitation * 10) AS BIGINT)) AS DOUBLE) / 10 AS precipitation
           FROM clean GROUP BY city, year, month),
r AS (SELECT city, CAST(rank() OVER (PARTITION BY city ORDER BY precipitation DESC) AS INTEGER) AS rank, year, month, precipitation FROM m)
SELECT * FROM r WHERE rank <= 3
