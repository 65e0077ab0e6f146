-- Payload days that disagree with a stored clean row of the same city and date (temp_avg or precipitation).
WITH p AS (
  SELECT a.fetch_id, a.city, a.daily
  FROM api_payloads a JOIN city_catalog c ON c.city = a.city
  WHERE a.http_status = 200 AND a.daily IS NOT NULL AND len(a.daily.time) > 0
), d AS (
  SELECT fetch_id, city, CAST(i AS INTEGER) AS day_index, CAST(daily.time[i + 1] AS DATE) AS date,
         daily.temperature_2m_mean[i + 1] AS tmean, daily.temperature_2m_max[i + 1] AS tmax,
         daily.temperature_2m_min[i + 1] AS tmin, daily.precipitation_sum[i + 1] AS prec
  FROM p, unnest(range(len(p.daily.time))) AS u(i)
), n AS (
  SELECT *,
    list_transform([tmean, prec], lambda x:
      CASE WHEN x IS NULL THEN NULL
           WHEN x * 10 - floor(x * 10) = 0.5 AND x * 2 - (x * 10 - x * 8) > 0 THEN (floor(x * 10) + 1) / 10 + 0.0
           WHEN x * 10 - floor(x * 10) = 0.5 AND x * 2 - (x * 10 - x * 8) < 0 THEN floor(x * 10) / 10 + 0.0
           ELSE round_even(x * 10, 0) / 10 + 0.0 END) AS v
  FROM d WHERE tmean IS NOT NULL AND tmax IS NOT NULL AND tmin IS NOT NULL
)
SELECT n.fetch_id, n.day_index, n.city, n.date, c.loaded_at,
       c.temp_avg AS raw_temp_avg, n.v[1] AS new_temp_avg,
       c.precipitation AS raw_precipitation, coalesce(n.v[2], 0.0) AS new_precipitation
FROM n JOIN clean c ON c.city = n.city AND c.date = n.date
WHERE c.temp_avg IS DISTINCT FROM n.v[1] OR c.precipitation IS DISTINCT FROM coalesce(n.v[2], 0.0)
