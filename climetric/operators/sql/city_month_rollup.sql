-- Shared monthly aggregate per city, year and month with exact one-decimal sums.
SELECT city, year, month, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(CAST(round(temp_avg * 10) AS BIGINT)) AS DOUBLE) / 10 AS temp_avg_sum,
       CAST(SUM(CAST(round(humidity * 10) AS BIGINT)) AS DOUBLE) / 10 AS humidity_sum,
       CAST(SUM(CAST(round(precipitation * 10) AS BIGINT)) AS DOUBLE) / 10 AS precipitation_sum,
       CAST(SUM(CAST(round(wind_speed * 10) AS BIGINT)) AS DOUBLE) / 10 AS wind_speed_sum,
       MAX(wind_speed) AS wind_speed_max, MIN(wind_speed) AS wind_speed_min,
       MAX(temp_max) AS temp_max_max, MIN(temp_min) AS temp_min_min,
       CAST(COUNT(*) FILTER (WHERE temp_max > 35) AS BIGINT) AS heat_days,
       CAST(COUNT(*) FILTER (WHERE temp_min < -10) AS BIGINT) AS cold_days,
       CAST(COUNT(*) FILTER (WHERE precipitation > 50) AS BIGINT) AS heavy_rain_days
FROM clean GROUP BY city, year, month
