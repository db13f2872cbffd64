-- Negatives over positives among the training rows of the stratified 30% split.
WITH features AS (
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
         row_number() OVER s AS rn,
         sum(log_amount) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_amount_sent,
         avg(log_amount) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sender_mean,
         stddev_samp(log_amount) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_std,
         step - lag(step) OVER s AS gap
  FROM base
  WINDOW s AS (PARTITION BY nameOrig ORDER BY step ASC NULLS LAST, txn_id)
), m AS (
  SELECT coalesce(quantile_cont(gap, 0.5), 0) AS med FROM w
), f AS (
  SELECT w.*,
         CASE WHEN prior_std IS NULL OR prior_std = 0 THEN 1.0 ELSE prior_std END AS sender_std,
         CAST(coalesce(gap, m.med) AS DOUBLE) AS time_since_last_tx
  FROM w, m
)
SELECT txn_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
       oldbalanceDest, newbalanceDest, isFraud,
       ((step % 24) + 24) % 24 AS hour,
       CASE WHEN length(nameOrig) > 0 AND length(nameDest) > 0
            THEN substr(nameOrig, 1, 1) || '-' || substr(nameDest, 1, 1) END AS tx_type,
       log_amount,
       least(rn, 6) AS tx_count_6hr,
       cum_amount_sent,
       sender_mean,
       sender_std,
       CASE WHEN sender_mean IS NULL THEN 0.0 ELSE (log_amount - sender_mean) / sender_std END AS zscore_amount,
       time_since_last_tx,
       CAST(CASE WHEN rn = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_first_tx
FROM f
WHERE txn_id IS NOT NULL AND step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
  AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL AND nameDest IS NOT NULL
  AND oldbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL AND isFraud IS NOT NULL
  AND log_amount IS NOT NULL AND cum_amount_sent IS NOT NULL
  AND length(nameOrig) > 0 AND length(nameDest) > 0
), c AS (
  SELECT count(*) FILTER (WHERE isFraud = 0) AS n0, count(*) FILTER (WHERE isFraud = 1) AS n1 FROM features
), t AS (
  SELECT CAST(n0 - round_even(0.3 * n0, 0) AS BIGINT) AS n_neg, CAST(n1 - round_even(0.3 * n1, 0) AS BIGINT) AS n_pos FROM c
)
SELECT n_neg, n_pos, CASE WHEN n_pos > 0 THEN n_neg / n_pos END AS scale_pos_weight FROM t
