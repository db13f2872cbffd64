-- The ten nameOrig accounts with the most fraud rows, ties to the smaller name.
WITH c AS (SELECT nameOrig, count(*) AS fraud_count FROM txns WHERE isFraud = 1 AND nameOrig IS NOT NULL GROUP BY nameOrig)
SELECT CAST(row_number() OVER (ORDER BY fraud_count DESC, nameOrig) AS INTEGER) AS rank, nameOrig, fraud_count
FROM c ORDER BY fraud_count DESC, nameOrig LIMIT 10
