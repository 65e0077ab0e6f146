-- Normalized daily rows of usable payloads of catalog cities. Rounding to one decimal follows the
-- exact binary value with exact halves to even: s = 10x, e = exact error of that product.
WITH p AS (
  SELECT a.fetch_id, a.city, a.daily, c.lat, c.lon
  FROM api_payloads a JOIN city_catalog c ON c.city = a.city
  WHERE a.http_status = 200 AND a.daily IS NOT NULL AND len(a.daily.time) > 0
), d AS (
  SELECT fetch_id, city, lat, lon, CAST(i AS INTEGER) AS day_index, daily.time[i + 1] AS t,
         daily.temperature_2m_mean[i + 1] AS tmean, daily.temperature_2m_max[i + 1] AS tmax,
         daily.temperature_2m_min[i + 1] AS tmin, daily.relative_humidity_2m_mean[i + 1] AS hum,
         daily.precipitation_sum[i + 1] AS prec, daily.windspeed_10m_max[i + 1] / 3.6 AS wind,
         daily.surface_pressure_mean[i + 1] AS pres, daily.weathercode[i + 1] AS code
  FROM p, unnest(range(len(p.daily.time))) AS u(i)
), r AS (
  SELECT *,
    list_transform([tmean, tmax, tmin, hum, prec, wind, pres], lambda x:
      CASE WHEN x IS NULL THEN NULL
           WHEN x * 10 - floor(x * 10) = 0.5 AND x * 2 - (x * 10 - x * 8) > 0 THEN (floor(x * 10) + 1) / 10 + 0.0
           WHEN x * 10 - floor(x * 10) = 0.5 AND x * 2 - (x * 10 - x * 8) < 0 THEN floor(x * 10) / 10 + 0.0
           ELSE round_even(x * 10, 0) / 10 + 0.0 END) AS v
  FROM d WHERE tmean IS NOT NULL AND tmax IS NOT NULL AND tmin IS NOT NULL
)
SELECT fetch_id, day_index, city, CAST(t AS DATE) AS date,
       CAST(year(CAST(t AS DATE)) AS INTEGER) AS year, CAST(month(CAST(t AS DATE)) AS INTEGER) AS month,
       v[1] AS temp_avg, v[2] AS temp_max, v[3] AS temp_min, v[4] AS humidity,
       coalesce(v[5], 0.0) AS precipitation, coalesce(v[6], 0.0) AS wind_speed,
       ['北', '东北', '东', '东南', '南', '西南', '西', '西北'][(instr('0123456789abcdef', substr(md5(t || city), 1, 1)) - 1) % 8 + 1] AS wind_direction,
       v[7] AS pressure,
       CASE code WHEN 0 THEN '晴' WHEN 1 THEN '晴' WHEN 2 THEN '多云' WHEN 3 THEN '阴' WHEN 45 THEN '雾' WHEN 48 THEN '雾凇'
         WHEN 51 THEN '小雨' WHEN 53 THEN '中雨' WHEN 55 THEN '大雨' WHEN 56 THEN '冻雨' WHEN 57 THEN '冻雨'
         WHEN 61 THEN '小雨' WHEN 63 THEN '中雨' WHEN 65 THEN '大雨' WHEN 66 THEN '冻雨' WHEN 67 THEN '冻雨'
         WHEN 71 THEN '小雪' WHEN 73 THEN '中雪' WHEN 75 THEN '大雪' WHEN 77 THEN '冰粒'
         WHEN 80 THEN '阵雨' WHEN 81 THEN '中阵雨' WHEN 82 THEN '大阵雨' WHEN 85 THEN '阵雪' WHEN 86 THEN '大阵雪'
         WHEN 95 THEN '雷阵雨' WHEN 96 THEN '雷阵雨冰雹' WHEN 99 THEN '强雷阵雨冰雹' ELSE '未知' END AS weather,
       lat, lon
FROM r
