-- Per catalog city: collected, raw rows, usable and failed payloads, last fetch time.
SELECT c.city,
       coalesce(r.n, 0) > 0 AS collected,
       CAST(coalesce(r.n, 0) AS BIGINT) AS raw_rows,
       CAST(coalesce(p.usable, 0) AS BIGINT) AS usable_payloads,
       CAST(coalesce(p.failed, 0) AS BIGINT) AS failed_payloads,
       p.last_fetched_at
FROM city_catalog c
LEFT JOIN (SELECT city, COUNT(*) AS n FROM raw_observations GROUP BY city) r ON r.city = c.city
LEFT JOIN (SELECT city,
                  COUNT(*) FILTER (WHERE http_status = 200 AND daily IS NOT NULL AND len(daily.time) > 0) AS usable,
                  COUNT(*) FILTER (WHERE http_status <> 200) AS failed,
                  MAX(fetched_at) AS last_fetched_at
           FROM api_payloads GROUP BY city) p ON p.city = c.city
