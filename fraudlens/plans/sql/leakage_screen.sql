-- Correlation of each candidate feature with the label and whether it is too strong.
WITH loaded AS (
  SELECT txn_id, step, type, CASE WHEN CAST(amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE amount END AS amount,
         nameOrig, CASE WHEN CAST(oldbalanceOrg AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN CAST(newbalanceOrig AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceOrig END AS newbalanceOrig,
         nameDest, CASE WHEN CAST(oldbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN CAST(newbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud
  FROM txns
), flagged AS (
  SELECT *,
    CASE WHEN oldbalanceOrg IS NOT NULL AND amount IS NOT NULL THEN CAST(oldbalanceOrg = amount AS INTEGER) END AS is_balance_drained,
    CASE WHEN amount IS NOT NULL THEN CAST(amount = 10000000.0 AS INTEGER) END AS max_tx_amount
  FROM loaded
), c AS (
  SELECT 'step' AS feature, CASE WHEN stddev_samp(step::DOUBLE) FILTER (WHERE step IS NOT NULL) > 0 AND stddev_samp(isFraud::DOUBLE) FILTER (WHERE step IS NOT NULL) > 0 THEN least(greatest(covar_samp(step::DOUBLE, isFraud::DOUBLE) / (stddev_samp(step::DOUBLE) FILTER (WHERE step IS NOT NULL) * stddev_samp(isFraud::DOUBLE) FILTER (WHERE step IS NOT NULL)), -1.0), 1.0) END AS corr FROM flagged
  UNION ALL
  SELECT 'amount' AS feature, CASE WHEN stddev_samp(amount::DOUBLE) FILTER (WHERE amount IS NOT NULL) > 0 AND stddev_samp(isFraud::DOUBLE) FILTER (WHERE amount IS NOT NULL) > 0 THEN least(greatest(covar_samp(amount::DOUBLE, isFraud::DOUBLE) / (stddev_samp(amount::DOUBLE) FILTER (WHERE amount IS NOT NULL) * stddev_samp(isFraud::DOUBLE) FILTER (WHERE amount IS NOT NULL)), -1.0), 1.0) END AS corr FROM flagged
  UNION ALL
  SELECT 'oldbalanceOrg' AS feature, CASE WHEN stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL) > 0 AND stddev_samp(isFraud::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL) > 0 THEN least(greatest(covar_samp(oldbalanceOrg::DOUBLE, isFraud::DOUBLE) / (stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL) * stddev_samp(isFraud::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL)), -1.0), 1.0) END AS corr FROM flagged
  UNION ALL
  SELECT 'newbalanceOrig' AS feature, CASE WHEN stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL) > 0 AND stddev_samp(isFraud::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL) > 0 THEN least(greatest(covar_samp(newbalanceOrig::DOUBLE, isFraud::DOUBLE) / (stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL) * stddev_samp(isFraud::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL)), -1.0), 1.0) END AS corr FROM flagged
  UNION ALL
  SELECT 'oldbalanceDest' AS feature, CASE WHEN stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL) > 0 AND stddev_samp(isFraud::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL) > 0 THEN least(greatest(covar_samp(oldbalanceDest::DOUBLE, isFraud::DOUBLE) / (stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL) * stddev_samp(isFraud::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL)), -1.0), 1.0) END AS corr FROM flagged
  UNION ALL
  SELECT 'newbalanceDest' AS feature, CASE WHEN stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL) > 0 AND stddev_samp(isFraud::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL) > 0 THEN least(greatest(covar_samp(newbalanceDest::DOUBLE, isFraud::DOUBLE) / (stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL) * stddev_samp(isFraud::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL)), -1.0), 1.0) END AS corr FROM flagged
  UNION ALL
  SELECT 'is_balance_drained' AS feature, CASE WHEN stddev_samp(is_balance_drained::DOUBLE) FILTER (WHERE is_balance_drained IS NOT NULL) > 0 AND stddev_samp(isFraud::DOUBLE) FILTER (WHERE is_balance_drained IS NOT NULL) > 0 THEN least(greatest(covar_samp(is_balance_drained::DOUBLE, isFraud::DOUBLE) / (stddev_samp(is_balance_drained::DOUBLE) FILTER (WHERE is_balance_drained IS NOT NULL) * stddev_samp(isFraud::DOUBLE) FILTER (WHERE is_balance_drained IS NOT NULL)), -1.0), 1.0) END AS corr FROM flagged
  UNION ALL
  SELECT 'max_tx_amount' AS feature, CASE WHEN stddev_samp(max_tx_amount::DOUBLE) FILTER (WHERE max_tx_amount IS NOT NULL) > 0 AND stddev_samp(isFraud::DOUBLE) FILTER (WHERE max_tx_amount IS NOT NULL) > 0 THEN least(greatest(covar_samp(max_tx_amount::DOUBLE, isFraud::DOUBLE) / (stddev_samp(max_tx_amount::DOUBLE) FILTER (WHERE max_tx_amount IS NOT NULL) * stddev_samp(isFraud::DOUBLE) FILTER (WHERE max_tx_amount IS NOT NULL)), -1.0), 1.0) END AS corr FROM flagged
)
SELECT feature, corr, coalesce(abs(corr) >= 0.5, false) AS leaky FROM c
