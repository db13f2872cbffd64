-- For new transactions, history frauds at the destination in strictly earlier steps.
WITH c AS (
  SELECT r.txn_id, r.step, r.nameDest,
         (SELECT count(*) FROM txns h WHERE h.isFraud = 1 AND h.step IS NOT NULL AND h.nameDest = r.nameDest AND h.step < r.step) AS n
  FROM new_txns r
)
SELECT txn_id, step, nameDest, CAST(CASE WHEN coalesce(n, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_repeat_perpetrator,
       CAST(coalesce(n, 0) AS BIGINT) AS prior_fraud_count FROM c
