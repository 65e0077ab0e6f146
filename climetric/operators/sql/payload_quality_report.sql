-- Per landed response: usable, days, incomplete days, malformed arrays, extra elements, in catalog.
WITH p AS (SELECT *, coalesce(len(daily.time), 0) AS n FROM api_payloads)
SELECT fetch_id, city, http_status,
  coalesce(http_status = 200 AND daily IS NOT NULL AND n > 0, false) AS usable,
  CAST(CASE WHEN daily IS NULL THEN 0 ELSE n END AS INTEGER) AS days,
  CAST(CASE WHEN daily IS NULL OR n = 0 THEN 0 ELSE
    len(list_filter(range(n), lambda i:
      daily.temperature_2m_max IS NULL OR len(daily.temperature_2m_max) <= i OR daily.temperature_2m_max[i + 1] IS NULL
      OR daily.temperature_2m_min IS NULL OR len(daily.temperature_2m_min) <= i OR daily.temperature_2m_min[i + 1] IS NULL
      OR daily.temperature_2m_mean IS NULL OR len(daily.temperature_2m_mean) <= i OR daily.temperature_2m_mean[i + 1] IS NULL))
  END AS INTEGER) AS incomplete_days,
  CAST(CASE WHEN daily IS NULL THEN 0 ELSE
    (CASE WHEN daily.temperature_2m_max IS NULL OR len(daily.temperature_2m_max) < n THEN 1 ELSE 0 END)
  + (CASE WHEN daily.temperature_2m_min IS NULL OR len(daily.temperature_2m_min) < n THEN 1 ELSE 0 END)
  + (CASE WHEN daily.temperature_2m_mean IS NULL OR len(daily.temperature_2m_mean) < n THEN 1 ELSE 0 END)
  + (CASE WHEN daily.precipitation_sum IS NULL OR len(daily.precipitation_sum) < n THEN 1 ELSE 0 END)
  + (CASE WHEN daily.windspeed_10m_max IS NULL OR len(daily.windspeed_10m_max) < n THEN 1 ELSE 0 END)
  + (CASE WHEN daily.relative_humidity_2m_mean IS NULL OR len(daily.relative_humidity_2m_mean) < n THEN 1 ELSE 0 END)
  + (CASE WHEN daily.surface_pressure_mean IS NULL OR len(daily.surface_pressure_mean) < n THEN 1 ELSE 0 END)
  + (CASE WHEN daily.weathercode IS NULL OR len(daily.weathercode) < n THEN 1 ELSE 0 END)
  END AS INTEGER) AS bad_arrays,
  CAST(CASE WHEN daily IS NULL THEN 0 ELSE
    greatest(coalesce(len(daily.temperature_2m_max), 0) - n, 0) + greatest(coalesce(len(daily.temperature_2m_min), 0) - n, 0)
  + greatest(coalesce(len(daily.temperature_2m_mean), 0) - n, 0) + greatest(coalesce(len(daily.precipitation_sum), 0) - n, 0)
  + greatest(coalesce(len(daily.windspeed_10m_max), 0) - n, 0) + greatest(coalesce(len(daily.relative_humidity_2m_mean), 0) - n, 0)
  + greatest(coalesce(len(daily.surface_pressure_mean), 0) - n, 0) + greatest(coalesce(len(daily.weathercode), 0) - n, 0)
  END AS INTEGER) AS extra_elements,
  city IN (SELECT city FROM city_catalog) AS in_catalog
FROM p
