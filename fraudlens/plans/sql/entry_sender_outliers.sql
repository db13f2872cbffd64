-- The 100 transactions with the largest absolute z-score against their sender's history.
WITH loaded AS (
  SELECT txn_id, step, type,
         CASE WHEN CAST(amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE amount END AS amount,
         nameOrig,
         CASE WHEN CAST(oldbalanceOrg AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN CAST(newbalanceOrig AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceOrig END AS newbalanceOrig,
         nameDest,
         CASE WHEN CAST(oldbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN CAST(newbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud
  FROM txns
), base AS (
  SELECT *, CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount
  FROM loaded WHERE nameOrig IS NOT NULL
), w AS (
  SELECT *,
         sum(log_amount) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_amount_sent,
         avg(log_amount) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sender_mean,
         stddev_samp(log_amount) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_std
  FROM base
  WINDOW s AS (PARTITION BY nameOrig ORDER BY step ASC NULLS LAST, txn_id)
), f AS (
  SELECT *,
         CASE WHEN prior_std IS NULL OR prior_std = 0 THEN 1.0 ELSE prior_std END AS sender_std
  FROM w
), z AS (
  SELECT *, CASE WHEN sender_mean IS NULL THEN 0.0 ELSE (log_amount - sender_mean) / sender_std END AS zscore_amount
  FROM f
  WHERE txn_id IS NOT NULL AND step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
    AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL AND nameDest IS NOT NULL
    AND oldbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL AND isFraud IS NOT NULL
    AND log_amount IS NOT NULL AND cum_amount_sent IS NOT NULL
    AND length(nameOrig) > 0 AND length(nameDest) > 0
)
SELECT txn_id, nameOrig, step, log_amount, sender_mean, sender_std, zscore_amount
FROM z ORDER BY abs(zscore_amount) DESC, txn_id LIMIT 100
