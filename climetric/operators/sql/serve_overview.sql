-- One summary record: latest year, city count, latest-year means, extremes and extreme-day means.
WITH y AS (
  SELECT city, year,
    CAST((t - r) // n + CASE WHEN 2 * r > n THEN 1 WHEN 2 * r < n THEN 0 ELSE abs(((t - r) // n) % 2) END AS DOUBLE) / 10 AS avg_temp
  FROM (SELECT *, ((t % n) + n) % n AS r FROM (
    SELECT city, year, SUM(CAST(round(temp_avg * 10) AS BIGINT)) AS t, COUNT(temp_avg) AS n FROM clean GROUP BY city, year))
), ext AS (
  SELECT hi.city, hi.max_temp,
         (SELECT strftime(MAX(c.date), '%Y-%m-%d') FROM clean c WHERE c.city = hi.city AND c.temp_max = hi.max_temp) AS max_temp_date,
         hi.min_temp,
         (SELECT strftime(MAX(c.date), '%Y-%m-%d') FROM clean c WHERE c.city = hi.city AND c.temp_min = hi.min_temp) AS min_temp_date
  FROM (SELECT city, MAX(temp_max) AS max_temp, MIN(temp_min) AS min_temp FROM clean GROUP BY city) hi
), ey AS (
  SELECT city, year, COUNT(*) FILTER (WHERE temp_max > 35) AS h, COUNT(*) FILTER (WHERE temp_min < -10) AS c,
         COUNT(*) FILTER (WHERE precipitation > 50) AS w
  FROM clean WHERE year IS NOT NULL GROUP BY city, year
), es AS (SELECT city, COUNT(*) AS n, 10 * SUM(h) AS h, 10 * SUM(c) AS c, 10 * SUM(w) AS w FROM ey GROUP BY city),
ew AS (
  SELECT city,
    CAST((h - h % n) // n + CASE WHEN 2 * (h % n) > n THEN 1 WHEN 2 * (h % n) < n THEN 0 ELSE ((h - h % n) // n) % 2 END AS DOUBLE) / 10 AS avg_extreme_heat_days,
    CAST((c - c % n) // n + CASE WHEN 2 * (c % n) > n THEN 1 WHEN 2 * (c % n) < n THEN 0 ELSE ((c - c % n) // n) % 2 END AS DOUBLE) / 10 AS avg_extreme_cold_days,
    CAST((w - w % n) // n + CASE WHEN 2 * (w % n) > n THEN 1 WHEN 2 * (w % n) < n THEN 0 ELSE ((w - w % n) // n) % 2 END AS DOUBLE) / 10 AS avg_heavy_rain_days
  FROM es
)
SELECT CAST(coalesce((SELECT MAX(year) FROM y), 2024) AS INTEGER) AS latest_year,
       CAST((SELECT COUNT(DISTINCT city) FROM y) AS BIGINT) AS city_count,
       coalesce((SELECT list(struct_pack(city := city, year := year, avg_temp := avg_temp) ORDER BY city)
                 FROM y WHERE year = (SELECT MAX(year) FROM y)), []) AS latest_avg_temps,
       coalesce((SELECT list(struct_pack(city := city, max_temp := max_temp, max_temp_date := max_temp_date,
                                         min_temp := min_temp, min_temp_date := min_temp_date) ORDER BY city) FROM ext), []) AS extremes,
       coalesce((SELECT list(struct_pack(city := city, avg_extreme_heat_days := avg_extreme_heat_days,
                                         avg_extreme_cold_days := avg_extreme_cold_days,
                                         avg_heavy_rain_days := avg_heavy_rain_days) ORDER BY city) FROM ew), []) AS extreme_weather
