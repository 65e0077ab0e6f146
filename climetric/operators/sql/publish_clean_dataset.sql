-- Published clean rows per year.
SELECT year, CAST(COUNT(*) AS BIGINT) AS rows FROM clean GROUP BY year
