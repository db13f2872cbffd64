-- Carry-over sender statistics: each row takes the expanding statistics
-- of the row before it in (sender, step, txn_id) order.
WITH base AS (
  SELECT txn_id, nameOrig, step,
         CASE WHEN amount > -1 AND CAST(amount AS VARCHAR) NOT ILIKE '%nan' THEN ln(1 + amount) END AS log_amount
  FROM txns WHERE nameOrig IS NOT NULL
), e AS (
  SELECT *,
         avg(log_amount) OVER s AS m,
         stddev_samp(log_amount) OVER s AS sd
  FROM base
  WINDOW s AS (PARTITION BY nameOrig ORDER BY step ASC NULLS LAST, txn_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), g AS (
  SELECT *,
         lag(m) OVER o AS sender_mean,
         CASE WHEN lag(sd) OVER o IS NULL OR lag(sd) OVER o = 0 THEN 1.0 ELSE lag(sd) OVER o END AS sender_std
  FROM e
  WINDOW o AS (ORDER BY nameOrig, step ASC NULLS LAST, txn_id)
)
SELECT txn_id, nameOrig, step, log_amount, sender_mean, sender_std,
       (log_amount - sender_mean) / sender_std AS zscore_amount
FROM g
WHERE sender_mean IS NOT NULL AND log_amount IS NOT NULL
