-- Mean and exact median of each money column per label, long form.
WITH loaded AS (
  SELECT txn_id, step, type, CASE WHEN CAST(amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE amount END AS amount,
         nameOrig, CASE WHEN CAST(oldbalanceOrg AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN CAST(newbalanceOrig AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceOrig END AS newbalanceOrig,
         nameDest, CASE WHEN CAST(oldbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN CAST(newbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud
  FROM txns
)
SELECT isFraud, 'amount' AS column_name, 'mean' AS statistic, avg(amount) AS value FROM loaded GROUP BY isFraud
UNION ALL
SELECT isFraud, 'amount' AS column_name, 'median' AS statistic, quantile_cont(amount, 0.5) AS value FROM loaded GROUP BY isFraud
UNION ALL
SELECT isFraud, 'oldbalanceOrg' AS column_name, 'mean' AS statistic, avg(oldbalanceOrg) AS value FROM loaded GROUP BY isFraud
UNION ALL
SELECT isFraud, 'oldbalanceOrg' AS column_name, 'median' AS statistic, quantile_cont(oldbalanceOrg, 0.5) AS value FROM loaded GROUP BY isFraud
UNION ALL
SELECT isFraud, 'newbalanceOrig' AS column_name, 'mean' AS statistic, avg(newbalanceOrig) AS value FROM loaded GROUP BY isFraud
UNION ALL
SELECT isFraud, 'newbalanceOrig' AS column_name, 'median' AS statistic, quantile_cont(newbalanceOrig, 0.5) AS value FROM loaded GROUP BY isFraud
UNION ALL
SELECT isFraud, 'oldbalanceDest' AS column_name, 'mean' AS statistic, avg(oldbalanceDest) AS value FROM loaded GROUP BY isFraud
UNION ALL
SELECT isFraud, 'oldbalanceDest' AS column_name, 'median' AS statistic, quantile_cont(oldbalanceDest, 0.5) AS value FROM loaded GROUP BY isFraud
UNION ALL
SELECT isFraud, 'newbalanceDest' AS column_name, 'mean' AS statistic, avg(newbalanceDest) AS value FROM loaded GROUP BY isFraud
UNION ALL
SELECT isFraud, 'newbalanceDest' AS column_name, 'median' AS statistic, quantile_cont(newbalanceDest, 0.5) AS value FROM loaded GROUP BY isFraud
