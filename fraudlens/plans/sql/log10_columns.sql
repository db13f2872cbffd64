-- Base-10 log of one plus each money column, per transaction.
WITH loaded AS (
  SELECT txn_id, step, type, CASE WHEN CAST(amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE amount END AS amount,
         nameOrig, CASE WHEN CAST(oldbalanceOrg AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN CAST(newbalanceOrig AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceOrig END AS newbalanceOrig,
         nameDest, CASE WHEN CAST(oldbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN CAST(newbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud
  FROM txns
)
SELECT txn_id, CASE WHEN amount > -1 THEN log10(amount + 1) END AS log10_amount, CASE WHEN oldbalanceOrg > -1 THEN log10(oldbalanceOrg + 1) END AS log10_oldbalanceOrg, CASE WHEN newbalanceOrig > -1 THEN log10(newbalanceOrig + 1) END AS log10_newbalanceOrig, CASE WHEN oldbalanceDest > -1 THEN log10(oldbalanceDest + 1) END AS log10_oldbalanceDest, CASE WHEN newbalanceDest > -1 THEN log10(newbalanceDest + 1) END AS log10_newbalanceDest FROM loaded
