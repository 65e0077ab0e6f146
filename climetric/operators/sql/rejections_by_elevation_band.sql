-- Raw, removed and pressure-failed rows per 500 m elevation band of catalog cities.
WITH raw AS (
  SELECT * FROM raw_observations
  WHERE NOT coalesce(city = 'city' AND date = 'date' AND year = 'year' AND month = 'month' AND temp_avg = 'temp_avg'
           AND temp_max = 'temp_max' AND temp_min = 'temp_min' AND humidity = 'humidity'
           AND precipitation = 'precipitation' AND wind_speed = 'wind_speed' AND wind_direction = 'wind_direction'
           AND pressure = 'pressure' AND weather = 'weather' AND lat = 'lat' AND lon = 'lon', false)
), per_city AS (
  SELECT city, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE NOT coalesce(
             regexp_matches(pressure, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
             AND TRY_CAST(trim(pressure) AS DOUBLE) BETWEEN 900 AND 1100, false)) AS pf
  FROM raw GROUP BY city
), kept AS (SELECT city, COUNT(*) AS k FROM clean GROUP BY city)
SELECT CAST(floor(c.elevation_m / 500) * 500 AS INTEGER) AS elevation_band,
       CAST(SUM(p.rows) AS BIGINT) AS rows,
       CAST(SUM(p.rows - coalesce(k.k, 0)) AS BIGINT) AS removed_rows,
       CAST(SUM(p.pf) AS BIGINT) AS pressure_failed_rows
FROM per_city p JOIN city_catalog c ON p.city = c.city LEFT JOIN kept k ON k.city = p.city
GROUP BY 1
