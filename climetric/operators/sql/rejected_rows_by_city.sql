-- Share of raw rows removed by validation per city text, header lines left out.
WITH raw AS (
  SELECT * FROM raw_observations
  WHERE NOT coalesce(city = 'city' AND date = 'date' AND year = 'year' AND month = 'month' AND temp_avg = 'temp_avg'
           AND temp_max = 'temp_max' AND temp_min = 'temp_min' AND humidity = 'humidity'
           AND precipitation = 'precipitation' AND wind_speed = 'wind_speed' AND wind_direction = 'wind_direction'
           AND pressure = 'pressure' AND weather = 'weather' AND lat = 'lat' AND lon = 'lon', false)
), kept AS (SELECT city, COUNT(*) AS k FROM clean GROUP BY city)
SELECT raw.city, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - coalesce(any_value(kept.k), 0) AS BIGINT) AS removed_rows,
       CAST(COUNT(*) - coalesce(any_value(kept.k), 0) AS DOUBLE) / COUNT(*) AS removed_share
FROM raw LEFT JOIN kept ON raw.city IS NOT DISTINCT FROM kept.city
GROUP BY raw.city
