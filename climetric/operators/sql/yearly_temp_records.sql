-- Highest temp_max and lowest temp_min per city and year, with the latest date of each.
WITH hi AS (SELECT city, year, MAX(temp_max) AS max_temp, MIN(temp_min) AS min_temp FROM clean GROUP BY city, year)
SELECT hi.city, hi.year, hi.max_temp,
       (SELECT strftime(MAX(c.date), '%Y-%m-%d') FROM clean c
         WHERE c.city = hi.city AND c.year IS NOT DISTINCT FROM hi.year AND c.temp_max = hi.max_temp) AS max_temp_date,
       hi.min_temp,
       (SELECT strftime(MAX(c.date), '%Y-%m-%d') FROM clean c
         WHERE c.city = hi.city AND c.year IS NOT DISTINCT FROM hi.year AND c.temp_min = hi.min_temp) AS min_temp_date
FROM hi
