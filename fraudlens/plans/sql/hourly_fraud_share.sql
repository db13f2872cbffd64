-- Rows per hour of day and label with the label's share of the hour.
WITH c AS (
  SELECT ((step % 24) + 24) % 24 AS hour, isFraud, count(*) AS count FROM txns WHERE step IS NOT NULL GROUP BY 1, 2
)
SELECT hour, isFraud, count, count / sum(count) OVER (PARTITION BY hour) AS proportion FROM c
