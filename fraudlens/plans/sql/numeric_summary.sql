-- Count, mean, sample std, min, exact interpolated quartiles and max per numeric column.
WITH loaded AS (
  SELECT txn_id, step, type, CASE WHEN CAST(amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE amount END AS amount,
         nameOrig, CASE WHEN CAST(oldbalanceOrg AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN CAST(newbalanceOrig AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceOrig END AS newbalanceOrig,
         nameDest, CASE WHEN CAST(oldbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN CAST(newbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud
  FROM txns
)
SELECT 'txn_id' AS column_name, count(txn_id) AS count, avg(txn_id::DOUBLE) AS mean, stddev_samp(txn_id::DOUBLE) AS std, min(txn_id)::DOUBLE AS min, quantile_cont(txn_id::DOUBLE, 0.25) AS p25, quantile_cont(txn_id::DOUBLE, 0.5) AS p50, quantile_cont(txn_id::DOUBLE, 0.75) AS p75, max(txn_id)::DOUBLE AS max FROM loaded
UNION ALL
SELECT 'step' AS column_name, count(step) AS count, avg(step::DOUBLE) AS mean, stddev_samp(step::DOUBLE) AS std, min(step)::DOUBLE AS min, quantile_cont(step::DOUBLE, 0.25) AS p25, quantile_cont(step::DOUBLE, 0.5) AS p50, quantile_cont(step::DOUBLE, 0.75) AS p75, max(step)::DOUBLE AS max FROM loaded
UNION ALL
SELECT 'amount' AS column_name, count(amount) AS count, avg(amount::DOUBLE) AS mean, stddev_samp(amount::DOUBLE) AS std, min(amount)::DOUBLE AS min, quantile_cont(amount::DOUBLE, 0.25) AS p25, quantile_cont(amount::DOUBLE, 0.5) AS p50, quantile_cont(amount::DOUBLE, 0.75) AS p75, max(amount)::DOUBLE AS max FROM loaded
UNION ALL
SELECT 'oldbalanceOrg' AS column_name, count(oldbalanceOrg) AS count, avg(oldbalanceOrg::DOUBLE) AS mean, stddev_samp(oldbalanceOrg::DOUBLE) AS std, min(oldbalanceOrg)::DOUBLE AS min, quantile_cont(oldbalanceOrg::DOUBLE, 0.25) AS p25, quantile_cont(oldbalanceOrg::DOUBLE, 0.5) AS p50, quantile_cont(oldbalanceOrg::DOUBLE, 0.75) AS p75, max(oldbalanceOrg)::DOUBLE AS max FROM loaded
UNION ALL
SELECT 'newbalanceOrig' AS column_name, count(newbalanceOrig) AS count, avg(newbalanceOrig::DOUBLE) AS mean, stddev_samp(newbalanceOrig::DOUBLE) AS std, min(newbalanceOrig)::DOUBLE AS min, quantile_cont(newbalanceOrig::DOUBLE, 0.25) AS p25, quantile_cont(newbalanceOrig::DOUBLE, 0.5) AS p50, quantile_cont(newbalanceOrig::DOUBLE, 0.75) AS p75, max(newbalanceOrig)::DOUBLE AS max FROM loaded
UNION ALL
SELECT 'oldbalanceDest' AS column_name, count(oldbalanceDest) AS count, avg(oldbalanceDest::DOUBLE) AS mean, stddev_samp(oldbalanceDest::DOUBLE) AS std, min(oldbalanceDest)::DOUBLE AS min, quantile_cont(oldbalanceDest::DOUBLE, 0.25) AS p25, quantile_cont(oldbalanceDest::DOUBLE, 0.5) AS p50, quantile_cont(oldbalanceDest::DOUBLE, 0.75) AS p75, max(oldbalanceDest)::DOUBLE AS max FROM loaded
UNION ALL
SELECT 'newbalanceDest' AS column_name, count(newbalanceDest) AS count, avg(newbalanceDest::DOUBLE) AS mean, stddev_samp(newbalanceDest::DOUBLE) AS std, min(newbalanceDest)::DOUBLE AS min, quantile_cont(newbalanceDest::DOUBLE, 0.25) AS p25, quantile_cont(newbalanceDest::DOUBLE, 0.5) AS p50, quantile_cont(newbalanceDest::DOUBLE, 0.75) AS p75, max(newbalanceDest)::DOUBLE AS max FROM loaded
UNION ALL
SELECT 'isFraud' AS column_name, count(isFraud) AS count, avg(isFraud::DOUBLE) AS mean, stddev_samp(isFraud::DOUBLE) AS std, min(isFraud)::DOUBLE AS min, quantile_cont(isFraud::DOUBLE, 0.25) AS p25, quantile_cont(isFraud::DOUBLE, 0.5) AS p50, quantile_cont(isFraud::DOUBLE, 0.75) AS p75, max(isFraud)::DOUBLE AS max FROM loaded
