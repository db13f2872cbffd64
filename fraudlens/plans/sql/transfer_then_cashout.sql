-- Each history transfer with the same sender's cash-outs in the same or next six steps.
WITH loaded AS (
  SELECT txn_id, step, type, CASE WHEN CAST(amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE amount END AS amount,
         nameOrig, isFraud
  FROM txns
), t AS (
  SELECT * FROM loaded WHERE type = 'TRANSFER'
), c AS (
  SELECT nameOrig, step, amount FROM loaded WHERE type = 'CASH_OUT'
)
SELECT t.txn_id, t.step, t.nameOrig, t.amount, t.isFraud,
       (SELECT min(c.step) FROM c WHERE c.nameOrig = t.nameOrig AND c.step BETWEEN t.step AND t.step + 6) AS next_cashout_step,
       (SELECT count(*) FROM c WHERE c.nameOrig = t.nameOrig AND c.step BETWEEN t.step AND t.step + 6) AS cashouts_within,
       (SELECT count(*) FROM c WHERE c.nameOrig = t.nameOrig AND c.amount = t.amount
          AND c.step BETWEEN t.step AND t.step + 6) AS same_amount_cashouts
FROM t
