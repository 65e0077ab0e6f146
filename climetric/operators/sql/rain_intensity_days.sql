-- Rows per city, year and daily precipitation class.
SELECT city, year,
       CASE WHEN precipitation = 0 THEN 'dry' WHEN precipitation < 10 THEN 'light' WHEN precipitation < 25 THEN 'moderate'
            WHEN precipitation < 50 THEN 'heavy' WHEN precipitation < 100 THEN 'rainstorm' ELSE 'severe' END AS intensity,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM clean GROUP BY ALL
