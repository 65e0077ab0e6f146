-- Catalog cities that no raw row names, with the day range to request.
SELECT city, lat, lon, DATE '2020-01-01' AS start_date, DATE '2025-12-31' AS end_date
FROM city_catalog WHERE city NOT IN (SELECT city FROM raw_observations WHERE city IS NOT NULL)
