-- The ten nameDest accounts with the most fraud rows, ties to the smaller name.
WITH c AS (SELECT nameDest, count(*) AS fraud_count FROM txns WHERE isFraud = 1 AND nameDest IS NOT NULL GROUP BY nameDest)
SELECT CAST(row_number() OVER (ORDER BY fraud_count DESC, nameDest) AS INTEGER) AS rank, nameDest, fraud_count
FROM c ORDER BY fraud_count DESC, nameDest LIMIT 10
