-- Longest run of dry dates per city and year, and the start of the earliest such run.
WITH d AS (SELECT city, year, date, MAX(precipitation) AS p FROM clean GROUP BY city, year, date),
dry AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY city, year ORDER BY date) AS INTEGER) AS g
        FROM d WHERE date IS NOT NULL AND p = 0),
runs AS (SELECT city, year, COUNT(*) AS len, MIN(date) AS s FROM dry GROUP BY city, year, g),
best AS (SELECT city, year, MAX(len) AS len FROM runs GROUP BY city, year),
pick AS (SELECT r.city, r.year, r.len, MIN(r.s) AS s FROM runs r JOIN best b ON b.city = r.city AND b.year IS NOT DISTINCT FROM r.year AND b.len = r.len
         GROUP BY r.city, r.year, r.len),
ys AS (SELECT DISTINCT city, year FROM d)
SELECT ys.city, ys.year, CAST(coalesce(pick.len, 0) AS INTEGER) AS dry_days, pick.s AS start_date
FROM ys LEFT JOIN pick ON pick.city = ys.city AND pick.year IS NOT DISTINCT FROM ys.year
