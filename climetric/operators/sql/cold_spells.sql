-- Runs of at least three consecutive dates whose lowest temp_min is below -10.
WITH d AS (SELECT city, date, MIN(temp_min) AS v FROM clean WHERE date IS NOT NULL GROUP BY city, date),
h AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS g FROM d WHERE v < -10)
SELECT city, MIN(date) AS start_date, MAX(date) AS end_date, CAST(COUNT(*) AS INTEGER) AS days, MIN(v) AS lowest_temp
FROM h GROUP BY city, g HAVING COUNT(*) >= 3
