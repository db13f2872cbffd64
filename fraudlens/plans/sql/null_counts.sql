-- Missing values per column of the loaded history.
WITH loaded AS (
  SELECT txn_id, step, type, CASE WHEN CAST(amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE amount END AS amount,
         nameOrig, CASE WHEN CAST(oldbalanceOrg AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN CAST(newbalanceOrig AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceOrig END AS newbalanceOrig,
         nameDest, CASE WHEN CAST(oldbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN CAST(newbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud
  FROM txns
)
SELECT 'txn_id' AS column_name, CAST(count(*) FILTER (WHERE txn_id IS NULL) AS BIGINT) AS null_count FROM loaded
UNION ALL
SELECT 'step' AS column_name, CAST(count(*) FILTER (WHERE step IS NULL) AS BIGINT) AS null_count FROM loaded
UNION ALL
SELECT 'type' AS column_name, CAST(count(*) FILTER (WHERE type IS NULL) AS BIGINT) AS null_count FROM loaded
UNION ALL
SELECT 'amount' AS column_name, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_count FROM loaded
UNION ALL
SELECT 'nameOrig' AS column_name, CAST(count(*) FILTER (WHERE nameOrig IS NULL) AS BIGINT) AS null_count FROM loaded
UNION ALL
SELECT 'oldbalanceOrg' AS column_name, CAST(count(*) FILTER (WHERE oldbalanceOrg IS NULL) AS BIGINT) AS null_count FROM loaded
UNION ALL
SELECT 'newbalanceOrig' AS column_name, CAST(count(*) FILTER (WHERE newbalanceOrig IS NULL) AS BIGINT) AS null_count FROM loaded
UNION ALL
SELECT 'nameDest' AS column_name, CAST(count(*) FILTER (WHERE nameDest IS NULL) AS BIGINT) AS null_count FROM loaded
UNION ALL
SELECT 'oldbalanceDest' AS column_name, CAST(count(*) FILTER (WHERE oldbalanceDest IS NULL) AS BIGINT) AS null_count FROM loaded
UNION ALL
SELECT 'newbalanceDest' AS column_name, CAST(count(*) FILTER (WHERE newbalanceDest IS NULL) AS BIGINT) AS null_count FROM loaded
UNION ALL
SELECT 'isFraud' AS column_name, CAST(count(*) FILTER (WHERE isFraud IS NULL) AS BIGINT) AS null_count FROM loaded
