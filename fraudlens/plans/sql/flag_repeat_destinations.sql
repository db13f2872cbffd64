-- New transactions with the number of history frauds at their destination.
WITH f AS (SELECT nameDest, count(*) AS n FROM txns WHERE isFraud = 1 AND nameDest IS NOT NULL GROUP BY nameDest),
r AS (SELECT txn_id, step, type, CASE WHEN CAST(amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE amount END AS amount, nameOrig, CASE WHEN CAST(oldbalanceOrg AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg, CASE WHEN CAST(newbalanceOrig AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, nameDest, CASE WHEN CAST(oldbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceDest END AS oldbalanceDest, CASE WHEN CAST(newbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceDest END AS newbalanceDest FROM new_txns)
SELECT r.*, CAST(CASE WHEN coalesce(f.n, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_repeat_perpetrator,
       CAST(coalesce(f.n, 0) AS BIGINT) AS fraud_count_orig
FROM r LEFT JOIN f ON r.nameDest = f.nameDest
