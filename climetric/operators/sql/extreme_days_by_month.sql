-- Extreme heat, cold and heavy rain rows per city and calendar month over all years.
SELECT city, month, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE temp_max > 35) AS BIGINT) AS heat_days,
       CAST(COUNT(*) FILTER (WHERE temp_min < -10) AS BIGINT) AS cold_days,
       CAST(COUNT(*) FILTER (WHERE precipitation > 50) AS BIGINT) AS heavy_rain_days
FROM clean GROUP BY city, month
