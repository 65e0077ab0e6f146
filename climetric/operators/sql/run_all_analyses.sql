-- Row count of each of the ten saved results.
SELECT 'city_avg_temp' AS result, CAST(COUNT(*) AS BIGINT) AS rows FROM (SELECT DISTINCT city, year FROM clean)
UNION ALL SELECT 'city_temp_extremes', COUNT(*) FROM (SELECT DISTINCT city FROM clean)
UNION ALL SELECT 'monthly_precipitation', COUNT(*) FROM (SELECT DISTINCT city, year, month FROM clean)
UNION ALL SELECT 'seasonal_comparison', COUNT(*) FROM (SELECT DISTINCT city, year,
    CASE WHEN month BETWEEN 3 AND 5 THEN 1 WHEN month BETWEEN 6 AND 8 THEN 2 WHEN month BETWEEN 9 AND 11 THEN 3 ELSE 4 END FROM clean)
UNION ALL SELECT 'extreme_weather', COUNT(*) FROM (SELECT DISTINCT city FROM clean)
UNION ALL SELECT 'city_humidity', COUNT(*) FROM (SELECT DISTINCT city, year FROM clean)
UNION ALL SELECT 'wind_stats', COUNT(*) FROM (SELECT DISTINCT city FROM clean)
UNION ALL SELECT 'temp_trend', COUNT(*) FROM (SELECT DISTINCT city FROM clean)
UNION ALL SELECT 'precipitation_trend', COUNT(*) FROM (SELECT DISTINCT city FROM clean)
UNION ALL SELECT 'annual_extreme_trend', COUNT(*) FROM (SELECT DISTINCT city FROM clean)
