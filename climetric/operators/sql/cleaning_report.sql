-- Rows read, removed and kept by validation.
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST((SELECT COUNT(*) FROM raw_observations) - (SELECT COUNT(*) FROM clean) AS BIGINT) AS removed_rows,
       CAST((SELECT COUNT(*) FROM clean) AS BIGINT) AS kept_rows
FROM raw_observations
