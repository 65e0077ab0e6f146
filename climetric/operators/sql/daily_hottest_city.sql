-- For each date, the cities holding that date's highest temp_max.
WITH d AS (SELECT date, city, MAX(temp_max) AS temp_max FROM clean WHERE date IS NOT NULL GROUP BY date, city)
SELECT date, city, temp_max FROM d
WHERE temp_max = (SELECT MAX(temp_max) FROM d d2 WHERE d2.date = d.date)
