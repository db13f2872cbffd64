-- Each history cash-out with the same sender's transfers in the same or previous six steps.
WITH loaded AS (
  SELECT txn_id, step, type, CASE WHEN CAST(amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE amount END AS amount,
         nameOrig, isFraud
  FROM txns
), c AS (
  SELECT * FROM loaded WHERE type = 'CASH_OUT'
), t AS (
  SELECT nameOrig, step, amount FROM loaded WHERE type = 'TRANSFER'
)
SELECT c.txn_id, c.step, c.nameOrig, c.amount, c.isFraud,
       (SELECT max(t.step) FROM t WHERE t.nameOrig = c.nameOrig AND t.step BETWEEN c.step - 6 AND c.step) AS last_transfer_step,
       (SELECT count(*) FROM t WHERE t.nameOrig = c.nameOrig AND t.step BETWEEN c.step - 6 AND c.step) AS transfers_within,
       (SELECT count(*) FROM t WHERE t.nameOrig = c.nameOrig AND t.amount = c.amount
          AND t.step BETWEEN c.step - 6 AND c.step) AS same_amount_transfers
FROM c
