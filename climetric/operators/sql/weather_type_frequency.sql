-- Rows per city and weather label, with the label's share of the city's rows.
SELECT city, weather, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY city) AS share
FROM clean GROUP BY city, weather
