-- Raw observation rows kept by validation, typed. DuckDB dialect.
SELECT city,
       TRY_CAST(date AS DATE) AS date,
       TRY_CAST(year AS INTEGER) AS year,
       TRY_CAST(month AS INTEGER) AS month,
       TRY_CAST(trim(temp_avg) AS DOUBLE) AS temp_avg,
       TRY_CAST(trim(temp_max) AS DOUBLE) AS temp_max,
       TRY_CAST(trim(temp_min) AS DOUBLE) AS temp_min,
       TRY_CAST(trim(humidity) AS DOUBLE) AS humidity,
       TRY_CAST(trim(precipitation) AS DOUBLE) AS precipitation,
       TRY_CAST(trim(wind_speed) AS DOUBLE) AS wind_speed,
       wind_direction,
       TRY_CAST(trim(pressure) AS DOUBLE) AS pressure,
       weather,
       TRY_CAST(trim(lat) AS DOUBLE) AS lat,
       TRY_CAST(trim(lon) AS DOUBLE) AS lon,
       loaded_at
FROM raw_observations
WHERE regexp_matches(temp_avg, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
  AND regexp_matches(humidity, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
  AND regexp_matches(precipitation, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
  AND regexp_matches(pressure, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
  AND CAST(trim(temp_avg) AS DOUBLE) BETWEEN -50 AND 55
  AND CAST(trim(humidity) AS DOUBLE) BETWEEN 0 AND 100
  AND CAST(trim(precipitation) AS DOUBLE) >= 0 AND isfinite(CAST(trim(precipitation) AS DOUBLE))
  AND CAST(trim(pressure) AS DOUBLE) BETWEEN 900 AND 1100
