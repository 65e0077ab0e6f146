-- Removed raw rows with the first failing check.
WITH v AS (
  SELECT *,
    regexp_matches(temp_avg, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND isfinite(TRY_CAST(trim(temp_avg) AS DOUBLE)) AS ta_num,
    regexp_matches(humidity, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND isfinite(TRY_CAST(trim(humidity) AS DOUBLE)) AS hu_num,
    regexp_matches(precipitation, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND isfinite(TRY_CAST(trim(precipitation) AS DOUBLE)) AS pr_num,
    regexp_matches(pressure, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND isfinite(TRY_CAST(trim(pressure) AS DOUBLE)) AS ps_num
  FROM raw_observations
), r AS (
  SELECT * EXCLUDE (ta_num, hu_num, pr_num, ps_num),
    CASE
      WHEN city = 'city' AND date = 'date' AND year = 'year' AND month = 'month' AND temp_avg = 'temp_avg'
           AND temp_max = 'temp_max' AND temp_min = 'temp_min' AND humidity = 'humidity'
           AND precipitation = 'precipitation' AND wind_speed = 'wind_speed' AND wind_direction = 'wind_direction'
           AND pressure = 'pressure' AND weather = 'weather' AND lat = 'lat' AND lon = 'lon' THEN 'header'
      WHEN temp_avg IS NULL OR regexp_matches(temp_avg, '^\s*$') THEN 'temp_avg:missing'
      WHEN NOT coalesce(ta_num, false) THEN 'temp_avg:not_a_number'
      WHEN NOT (CAST(trim(temp_avg) AS DOUBLE) BETWEEN -50 AND 55) THEN 'temp_avg:out_of_range'
      WHEN humidity IS NULL OR regexp_matches(humidity, '^\s*$') THEN 'humidity:missing'
      WHEN NOT coalesce(hu_num, false) THEN 'humidity:not_a_number'
      WHEN NOT (CAST(trim(humidity) AS DOUBLE) BETWEEN 0 AND 100) THEN 'humidity:out_of_range'
      WHEN precipitation IS NULL OR regexp_matches(precipitation, '^\s*$') THEN 'precipitation:missing'
      WHEN NOT coalesce(pr_num, false) THEN 'precipitation:not_a_number'
      WHEN NOT (CAST(trim(precipitation) AS DOUBLE) >= 0) THEN 'precipitation:out_of_range'
      WHEN pressure IS NULL OR regexp_matches(pressure, '^\s*$') THEN 'pressure:missing'
      WHEN NOT coalesce(ps_num, false) THEN 'pressure:not_a_number'
      WHEN NOT (CAST(trim(pressure) AS DOUBLE) BETWEEN 900 AND 1100) THEN 'pressure:out_of_range'
    END AS reason
  FROM v
)
SELECT * FROM r WHERE reason IS NOT NULL
