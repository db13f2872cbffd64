-- Fraud rate per type and share of frauds leaving a zero sender balance.
WITH loaded AS (
  SELECT txn_id, step, type, CASE WHEN CAST(amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE amount END AS amount,
         nameOrig, CASE WHEN CAST(oldbalanceOrg AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN CAST(newbalanceOrig AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceOrig END AS newbalanceOrig,
         nameDest, CASE WHEN CAST(oldbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN CAST(newbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud
  FROM txns
)
SELECT type, count(*) AS rows, CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS frauds,
       count(*) FILTER (WHERE isFraud = 1) / count(*) AS fraud_rate,
       CASE WHEN count(*) FILTER (WHERE isFraud = 1) > 0 THEN
         count(*) FILTER (WHERE isFraud = 1 AND newbalanceOrig = 0) / count(*) FILTER (WHERE isFraud = 1) END AS drained_share
FROM loaded GROUP BY type
