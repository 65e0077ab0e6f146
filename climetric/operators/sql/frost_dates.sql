-- Last frost before July, first frost from July and frost-free days between, per city and year.
SELECT city, year,
       MAX(date) FILTER (WHERE temp_min < 0 AND month(date) < 7) AS last_spring_frost,
       MIN(date) FILTER (WHERE temp_min < 0 AND month(date) >= 7) AS first_autumn_frost,
       CAST(date_diff('day', MAX(date) FILTER (WHERE temp_min < 0 AND month(date) < 7),
                      MIN(date) FILTER (WHERE temp_min < 0 AND month(date) >= 7)) - 1 AS INTEGER) AS frost_free_days
FROM clean GROUP BY city, year
