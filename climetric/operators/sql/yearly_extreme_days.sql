-- Strict extreme-day counts per city and year.
SELECT city, year,
       CAST(COUNT(*) FILTER (WHERE temp_max > 35) AS BIGINT) AS extreme_heat_days,
       CAST(COUNT(*) FILTER (WHERE temp_min < -10) AS BIGINT) AS extreme_cold_days,
       CAST(COUNT(*) FILTER (WHERE precipitation > 50) AS BIGINT) AS heavy_rain_days
FROM clean GROUP BY city, year
