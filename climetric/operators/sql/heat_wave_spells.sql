-- Runs of at least three consecutive dates whose highest temp_max exceeds 35.
WITH d AS (SELECT city, date, MAX(temp_max) AS v FROM clean WHERE date IS NOT NULL GROUP BY city, date),
h AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS g FROM d WHERE v > 35)
SELECT city, MIN(date) AS start_date, MAX(date) AS end_date, CAST(COUNT(*) AS INTEGER) AS days, MAX(v) AS peak_temp
FROM h GROUP BY city, g HAVING COUNT(*) >= 3
