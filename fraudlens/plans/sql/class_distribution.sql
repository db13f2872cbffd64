-- Histogram of log10(value + 1) in bins of 0.1 per type, column and label.
WITH loaded AS (
  SELECT txn_id, step, type, CASE WHEN CAST(amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE amount END AS amount,
         nameOrig, CASE WHEN CAST(oldbalanceOrg AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN CAST(newbalanceOrig AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceOrig END AS newbalanceOrig,
         nameDest, CASE WHEN CAST(oldbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN CAST(newbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud
  FROM txns
), long AS (
  SELECT type, 'amount' AS column_name, isFraud, CASE WHEN amount > -1 THEN log10(amount + 1) END AS v FROM loaded WHERE type IN ('CASH_OUT', 'TRANSFER')
  UNION ALL
  SELECT type, 'oldbalanceOrg' AS column_name, isFraud, CASE WHEN oldbalanceOrg > -1 THEN log10(oldbalanceOrg + 1) END AS v FROM loaded WHERE type IN ('CASH_OUT', 'TRANSFER')
  UNION ALL
  SELECT type, 'newbalanceOrig' AS column_name, isFraud, CASE WHEN newbalanceOrig > -1 THEN log10(newbalanceOrig + 1) END AS v FROM loaded WHERE type IN ('CASH_OUT', 'TRANSFER')
  UNION ALL
  SELECT type, 'oldbalanceDest' AS column_name, isFraud, CASE WHEN oldbalanceDest > -1 THEN log10(oldbalanceDest + 1) END AS v FROM loaded WHERE type IN ('CASH_OUT', 'TRANSFER')
  UNION ALL
  SELECT type, 'newbalanceDest' AS column_name, isFraud, CASE WHEN newbalanceDest > -1 THEN log10(newbalanceDest + 1) END AS v FROM loaded WHERE type IN ('CASH_OUT', 'TRANSFER')
)
SELECT type, column_name, isFraud, CAST(floor(v / 0.1) AS BIGINT) AS bin, count(*) AS count
FROM long WHERE v IS NOT NULL GROUP BY 1, 2, 3, 4
