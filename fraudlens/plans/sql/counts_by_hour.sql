-- Rows per hour of day and label.
SELECT ((step % 24) + 24) % 24 AS hour, isFraud, count(*) AS count
FROM txns WHERE step IS NOT NULL GROUP BY 1, 2
