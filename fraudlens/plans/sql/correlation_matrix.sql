-- Pearson correlation of every ordered pair of numeric columns, pairwise complete.
WITH loaded AS (
  SELECT txn_id, step, type, CASE WHEN CAST(amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE amount END AS amount,
         nameOrig, CASE WHEN CAST(oldbalanceOrg AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN CAST(newbalanceOrig AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceOrig END AS newbalanceOrig,
         nameDest, CASE WHEN CAST(oldbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN CAST(newbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud
  FROM txns
)
SELECT 'step' AS col_a, 'step' AS col_b, CASE WHEN var_samp(step::DOUBLE) > 0 THEN 1.0 END AS corr FROM loaded
UNION ALL
SELECT 'step' AS col_a, 'amount' AS col_b, CASE WHEN stddev_samp(step::DOUBLE) FILTER (WHERE step IS NOT NULL AND amount IS NOT NULL) > 0 AND stddev_samp(amount::DOUBLE) FILTER (WHERE step IS NOT NULL AND amount IS NOT NULL) > 0 THEN least(greatest(covar_samp(step::DOUBLE, amount::DOUBLE) / (stddev_samp(step::DOUBLE) FILTER (WHERE step IS NOT NULL AND amount IS NOT NULL) * stddev_samp(amount::DOUBLE) FILTER (WHERE step IS NOT NULL AND amount IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'step' AS col_a, 'oldbalanceOrg' AS col_b, CASE WHEN stddev_samp(step::DOUBLE) FILTER (WHERE step IS NOT NULL AND oldbalanceOrg IS NOT NULL) > 0 AND stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE step IS NOT NULL AND oldbalanceOrg IS NOT NULL) > 0 THEN least(greatest(covar_samp(step::DOUBLE, oldbalanceOrg::DOUBLE) / (stddev_samp(step::DOUBLE) FILTER (WHERE step IS NOT NULL AND oldbalanceOrg IS NOT NULL) * stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE step IS NOT NULL AND oldbalanceOrg IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'step' AS col_a, 'newbalanceOrig' AS col_b, CASE WHEN stddev_samp(step::DOUBLE) FILTER (WHERE step IS NOT NULL AND newbalanceOrig IS NOT NULL) > 0 AND stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE step IS NOT NULL AND newbalanceOrig IS NOT NULL) > 0 THEN least(greatest(covar_samp(step::DOUBLE, newbalanceOrig::DOUBLE) / (stddev_samp(step::DOUBLE) FILTER (WHERE step IS NOT NULL AND newbalanceOrig IS NOT NULL) * stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE step IS NOT NULL AND newbalanceOrig IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'step' AS col_a, 'oldbalanceDest' AS col_b, CASE WHEN stddev_samp(step::DOUBLE) FILTER (WHERE step IS NOT NULL AND oldbalanceDest IS NOT NULL) > 0 AND stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE step IS NOT NULL AND oldbalanceDest IS NOT NULL) > 0 THEN least(greatest(covar_samp(step::DOUBLE, oldbalanceDest::DOUBLE) / (stddev_samp(step::DOUBLE) FILTER (WHERE step IS NOT NULL AND oldbalanceDest IS NOT NULL) * stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE step IS NOT NULL AND oldbalanceDest IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'step' AS col_a, 'newbalanceDest' AS col_b, CASE WHEN stddev_samp(step::DOUBLE) FILTER (WHERE step IS NOT NULL AND newbalanceDest IS NOT NULL) > 0 AND stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE step IS NOT NULL AND newbalanceDest IS NOT NULL) > 0 THEN least(greatest(covar_samp(step::DOUBLE, newbalanceDest::DOUBLE) / (stddev_samp(step::DOUBLE) FILTER (WHERE step IS NOT NULL AND newbalanceDest IS NOT NULL) * stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE step IS NOT NULL AND newbalanceDest IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'step' AS col_a, 'isFraud' AS col_b, CASE WHEN stddev_samp(step::DOUBLE) FILTER (WHERE step IS NOT NULL AND isFraud IS NOT NULL) > 0 AND stddev_samp(isFraud::DOUBLE) FILTER (WHERE step IS NOT NULL AND isFraud IS NOT NULL) > 0 THEN least(greatest(covar_samp(step::DOUBLE, isFraud::DOUBLE) / (stddev_samp(step::DOUBLE) FILTER (WHERE step IS NOT NULL AND isFraud IS NOT NULL) * stddev_samp(isFraud::DOUBLE) FILTER (WHERE step IS NOT NULL AND isFraud IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'amount' AS col_a, 'step' AS col_b, CASE WHEN stddev_samp(amount::DOUBLE) FILTER (WHERE amount IS NOT NULL AND step IS NOT NULL) > 0 AND stddev_samp(step::DOUBLE) FILTER (WHERE amount IS NOT NULL AND step IS NOT NULL) > 0 THEN least(greatest(covar_samp(amount::DOUBLE, step::DOUBLE) / (stddev_samp(amount::DOUBLE) FILTER (WHERE amount IS NOT NULL AND step IS NOT NULL) * stddev_samp(step::DOUBLE) FILTER (WHERE amount IS NOT NULL AND step IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'amount' AS col_a, 'amount' AS col_b, CASE WHEN var_samp(amount::DOUBLE) > 0 THEN 1.0 END AS corr FROM loaded
UNION ALL
SELECT 'amount' AS col_a, 'oldbalanceOrg' AS col_b, CASE WHEN stddev_samp(amount::DOUBLE) FILTER (WHERE amount IS NOT NULL AND oldbalanceOrg IS NOT NULL) > 0 AND stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE amount IS NOT NULL AND oldbalanceOrg IS NOT NULL) > 0 THEN least(greatest(covar_samp(amount::DOUBLE, oldbalanceOrg::DOUBLE) / (stddev_samp(amount::DOUBLE) FILTER (WHERE amount IS NOT NULL AND oldbalanceOrg IS NOT NULL) * stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE amount IS NOT NULL AND oldbalanceOrg IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'amount' AS col_a, 'newbalanceOrig' AS col_b, CASE WHEN stddev_samp(amount::DOUBLE) FILTER (WHERE amount IS NOT NULL AND newbalanceOrig IS NOT NULL) > 0 AND stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE amount IS NOT NULL AND newbalanceOrig IS NOT NULL) > 0 THEN least(greatest(covar_samp(amount::DOUBLE, newbalanceOrig::DOUBLE) / (stddev_samp(amount::DOUBLE) FILTER (WHERE amount IS NOT NULL AND newbalanceOrig IS NOT NULL) * stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE amount IS NOT NULL AND newbalanceOrig IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'amount' AS col_a, 'oldbalanceDest' AS col_b, CASE WHEN stddev_samp(amount::DOUBLE) FILTER (WHERE amount IS NOT NULL AND oldbalanceDest IS NOT NULL) > 0 AND stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE amount IS NOT NULL AND oldbalanceDest IS NOT NULL) > 0 THEN least(greatest(covar_samp(amount::DOUBLE, oldbalanceDest::DOUBLE) / (stddev_samp(amount::DOUBLE) FILTER (WHERE amount IS NOT NULL AND oldbalanceDest IS NOT NULL) * stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE amount IS NOT NULL AND oldbalanceDest IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'amount' AS col_a, 'newbalanceDest' AS col_b, CASE WHEN stddev_samp(amount::DOUBLE) FILTER (WHERE amount IS NOT NULL AND newbalanceDest IS NOT NULL) > 0 AND stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE amount IS NOT NULL AND newbalanceDest IS NOT NULL) > 0 THEN least(greatest(covar_samp(amount::DOUBLE, newbalanceDest::DOUBLE) / (stddev_samp(amount::DOUBLE) FILTER (WHERE amount IS NOT NULL AND newbalanceDest IS NOT NULL) * stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE amount IS NOT NULL AND newbalanceDest IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'amount' AS col_a, 'isFraud' AS col_b, CASE WHEN stddev_samp(amount::DOUBLE) FILTER (WHERE amount IS NOT NULL AND isFraud IS NOT NULL) > 0 AND stddev_samp(isFraud::DOUBLE) FILTER (WHERE amount IS NOT NULL AND isFraud IS NOT NULL) > 0 THEN least(greatest(covar_samp(amount::DOUBLE, isFraud::DOUBLE) / (stddev_samp(amount::DOUBLE) FILTER (WHERE amount IS NOT NULL AND isFraud IS NOT NULL) * stddev_samp(isFraud::DOUBLE) FILTER (WHERE amount IS NOT NULL AND isFraud IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'oldbalanceOrg' AS col_a, 'step' AS col_b, CASE WHEN stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND step IS NOT NULL) > 0 AND stddev_samp(step::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND step IS NOT NULL) > 0 THEN least(greatest(covar_samp(oldbalanceOrg::DOUBLE, step::DOUBLE) / (stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND step IS NOT NULL) * stddev_samp(step::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND step IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'oldbalanceOrg' AS col_a, 'amount' AS col_b, CASE WHEN stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND amount IS NOT NULL) > 0 AND stddev_samp(amount::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND amount IS NOT NULL) > 0 THEN least(greatest(covar_samp(oldbalanceOrg::DOUBLE, amount::DOUBLE) / (stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND amount IS NOT NULL) * stddev_samp(amount::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND amount IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'oldbalanceOrg' AS col_a, 'oldbalanceOrg' AS col_b, CASE WHEN var_samp(oldbalanceOrg::DOUBLE) > 0 THEN 1.0 END AS corr FROM loaded
UNION ALL
SELECT 'oldbalanceOrg' AS col_a, 'newbalanceOrig' AS col_b, CASE WHEN stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL) > 0 AND stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL) > 0 THEN least(greatest(covar_samp(oldbalanceOrg::DOUBLE, newbalanceOrig::DOUBLE) / (stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL) * stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'oldbalanceOrg' AS col_a, 'oldbalanceDest' AS col_b, CASE WHEN stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND oldbalanceDest IS NOT NULL) > 0 AND stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND oldbalanceDest IS NOT NULL) > 0 THEN least(greatest(covar_samp(oldbalanceOrg::DOUBLE, oldbalanceDest::DOUBLE) / (stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND oldbalanceDest IS NOT NULL) * stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND oldbalanceDest IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'oldbalanceOrg' AS col_a, 'newbalanceDest' AS col_b, CASE WHEN stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND newbalanceDest IS NOT NULL) > 0 AND stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND newbalanceDest IS NOT NULL) > 0 THEN least(greatest(covar_samp(oldbalanceOrg::DOUBLE, newbalanceDest::DOUBLE) / (stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND newbalanceDest IS NOT NULL) * stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND newbalanceDest IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'oldbalanceOrg' AS col_a, 'isFraud' AS col_b, CASE WHEN stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND isFraud IS NOT NULL) > 0 AND stddev_samp(isFraud::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND isFraud IS NOT NULL) > 0 THEN least(greatest(covar_samp(oldbalanceOrg::DOUBLE, isFraud::DOUBLE) / (stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND isFraud IS NOT NULL) * stddev_samp(isFraud::DOUBLE) FILTER (WHERE oldbalanceOrg IS NOT NULL AND isFraud IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'newbalanceOrig' AS col_a, 'step' AS col_b, CASE WHEN stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND step IS NOT NULL) > 0 AND stddev_samp(step::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND step IS NOT NULL) > 0 THEN least(greatest(covar_samp(newbalanceOrig::DOUBLE, step::DOUBLE) / (stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND step IS NOT NULL) * stddev_samp(step::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND step IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'newbalanceOrig' AS col_a, 'amount' AS col_b, CASE WHEN stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND amount IS NOT NULL) > 0 AND stddev_samp(amount::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND amount IS NOT NULL) > 0 THEN least(greatest(covar_samp(newbalanceOrig::DOUBLE, amount::DOUBLE) / (stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND amount IS NOT NULL) * stddev_samp(amount::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND amount IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'newbalanceOrig' AS col_a, 'oldbalanceOrg' AS col_b, CASE WHEN stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND oldbalanceOrg IS NOT NULL) > 0 AND stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND oldbalanceOrg IS NOT NULL) > 0 THEN least(greatest(covar_samp(newbalanceOrig::DOUBLE, oldbalanceOrg::DOUBLE) / (stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND oldbalanceOrg IS NOT NULL) * stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND oldbalanceOrg IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'newbalanceOrig' AS col_a, 'newbalanceOrig' AS col_b, CASE WHEN var_samp(newbalanceOrig::DOUBLE) > 0 THEN 1.0 END AS corr FROM loaded
UNION ALL
SELECT 'newbalanceOrig' AS col_a, 'oldbalanceDest' AS col_b, CASE WHEN stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND oldbalanceDest IS NOT NULL) > 0 AND stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND oldbalanceDest IS NOT NULL) > 0 THEN least(greatest(covar_samp(newbalanceOrig::DOUBLE, oldbalanceDest::DOUBLE) / (stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND oldbalanceDest IS NOT NULL) * stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND oldbalanceDest IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'newbalanceOrig' AS col_a, 'newbalanceDest' AS col_b, CASE WHEN stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND newbalanceDest IS NOT NULL) > 0 AND stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND newbalanceDest IS NOT NULL) > 0 THEN least(greatest(covar_samp(newbalanceOrig::DOUBLE, newbalanceDest::DOUBLE) / (stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND newbalanceDest IS NOT NULL) * stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND newbalanceDest IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'newbalanceOrig' AS col_a, 'isFraud' AS col_b, CASE WHEN stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND isFraud IS NOT NULL) > 0 AND stddev_samp(isFraud::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND isFraud IS NOT NULL) > 0 THEN least(greatest(covar_samp(newbalanceOrig::DOUBLE, isFraud::DOUBLE) / (stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND isFraud IS NOT NULL) * stddev_samp(isFraud::DOUBLE) FILTER (WHERE newbalanceOrig IS NOT NULL AND isFraud IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'oldbalanceDest' AS col_a, 'step' AS col_b, CASE WHEN stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND step IS NOT NULL) > 0 AND stddev_samp(step::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND step IS NOT NULL) > 0 THEN least(greatest(covar_samp(oldbalanceDest::DOUBLE, step::DOUBLE) / (stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND step IS NOT NULL) * stddev_samp(step::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND step IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'oldbalanceDest' AS col_a, 'amount' AS col_b, CASE WHEN stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND amount IS NOT NULL) > 0 AND stddev_samp(amount::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND amount IS NOT NULL) > 0 THEN least(greatest(covar_samp(oldbalanceDest::DOUBLE, amount::DOUBLE) / (stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND amount IS NOT NULL) * stddev_samp(amount::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND amount IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'oldbalanceDest' AS col_a, 'oldbalanceOrg' AS col_b, CASE WHEN stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND oldbalanceOrg IS NOT NULL) > 0 AND stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND oldbalanceOrg IS NOT NULL) > 0 THEN least(greatest(covar_samp(oldbalanceDest::DOUBLE, oldbalanceOrg::DOUBLE) / (stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND oldbalanceOrg IS NOT NULL) * stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND oldbalanceOrg IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'oldbalanceDest' AS col_a, 'newbalanceOrig' AS col_b, CASE WHEN stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND newbalanceOrig IS NOT NULL) > 0 AND stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND newbalanceOrig IS NOT NULL) > 0 THEN least(greatest(covar_samp(oldbalanceDest::DOUBLE, newbalanceOrig::DOUBLE) / (stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND newbalanceOrig IS NOT NULL) * stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND newbalanceOrig IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'oldbalanceDest' AS col_a, 'oldbalanceDest' AS col_b, CASE WHEN var_samp(oldbalanceDest::DOUBLE) > 0 THEN 1.0 END AS corr FROM loaded
UNION ALL
SELECT 'oldbalanceDest' AS col_a, 'newbalanceDest' AS col_b, CASE WHEN stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL) > 0 AND stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL) > 0 THEN least(greatest(covar_samp(oldbalanceDest::DOUBLE, newbalanceDest::DOUBLE) / (stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL) * stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'oldbalanceDest' AS col_a, 'isFraud' AS col_b, CASE WHEN stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND isFraud IS NOT NULL) > 0 AND stddev_samp(isFraud::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND isFraud IS NOT NULL) > 0 THEN least(greatest(covar_samp(oldbalanceDest::DOUBLE, isFraud::DOUBLE) / (stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND isFraud IS NOT NULL) * stddev_samp(isFraud::DOUBLE) FILTER (WHERE oldbalanceDest IS NOT NULL AND isFraud IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'newbalanceDest' AS col_a, 'step' AS col_b, CASE WHEN stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND step IS NOT NULL) > 0 AND stddev_samp(step::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND step IS NOT NULL) > 0 THEN least(greatest(covar_samp(newbalanceDest::DOUBLE, step::DOUBLE) / (stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND step IS NOT NULL) * stddev_samp(step::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND step IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'newbalanceDest' AS col_a, 'amount' AS col_b, CASE WHEN stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND amount IS NOT NULL) > 0 AND stddev_samp(amount::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND amount IS NOT NULL) > 0 THEN least(greatest(covar_samp(newbalanceDest::DOUBLE, amount::DOUBLE) / (stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND amount IS NOT NULL) * stddev_samp(amount::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND amount IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'newbalanceDest' AS col_a, 'oldbalanceOrg' AS col_b, CASE WHEN stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND oldbalanceOrg IS NOT NULL) > 0 AND stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND oldbalanceOrg IS NOT NULL) > 0 THEN least(greatest(covar_samp(newbalanceDest::DOUBLE, oldbalanceOrg::DOUBLE) / (stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND oldbalanceOrg IS NOT NULL) * stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND oldbalanceOrg IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'newbalanceDest' AS col_a, 'newbalanceOrig' AS col_b, CASE WHEN stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND newbalanceOrig IS NOT NULL) > 0 AND stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND newbalanceOrig IS NOT NULL) > 0 THEN least(greatest(covar_samp(newbalanceDest::DOUBLE, newbalanceOrig::DOUBLE) / (stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND newbalanceOrig IS NOT NULL) * stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND newbalanceOrig IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'newbalanceDest' AS col_a, 'oldbalanceDest' AS col_b, CASE WHEN stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND oldbalanceDest IS NOT NULL) > 0 AND stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND oldbalanceDest IS NOT NULL) > 0 THEN least(greatest(covar_samp(newbalanceDest::DOUBLE, oldbalanceDest::DOUBLE) / (stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND oldbalanceDest IS NOT NULL) * stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND oldbalanceDest IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'newbalanceDest' AS col_a, 'newbalanceDest' AS col_b, CASE WHEN var_samp(newbalanceDest::DOUBLE) > 0 THEN 1.0 END AS corr FROM loaded
UNION ALL
SELECT 'newbalanceDest' AS col_a, 'isFraud' AS col_b, CASE WHEN stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND isFraud IS NOT NULL) > 0 AND stddev_samp(isFraud::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND isFraud IS NOT NULL) > 0 THEN least(greatest(covar_samp(newbalanceDest::DOUBLE, isFraud::DOUBLE) / (stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND isFraud IS NOT NULL) * stddev_samp(isFraud::DOUBLE) FILTER (WHERE newbalanceDest IS NOT NULL AND isFraud IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'isFraud' AS col_a, 'step' AS col_b, CASE WHEN stddev_samp(isFraud::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND step IS NOT NULL) > 0 AND stddev_samp(step::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND step IS NOT NULL) > 0 THEN least(greatest(covar_samp(isFraud::DOUBLE, step::DOUBLE) / (stddev_samp(isFraud::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND step IS NOT NULL) * stddev_samp(step::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND step IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'isFraud' AS col_a, 'amount' AS col_b, CASE WHEN stddev_samp(isFraud::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND amount IS NOT NULL) > 0 AND stddev_samp(amount::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND amount IS NOT NULL) > 0 THEN least(greatest(covar_samp(isFraud::DOUBLE, amount::DOUBLE) / (stddev_samp(isFraud::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND amount IS NOT NULL) * stddev_samp(amount::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND amount IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'isFraud' AS col_a, 'oldbalanceOrg' AS col_b, CASE WHEN stddev_samp(isFraud::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND oldbalanceOrg IS NOT NULL) > 0 AND stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND oldbalanceOrg IS NOT NULL) > 0 THEN least(greatest(covar_samp(isFraud::DOUBLE, oldbalanceOrg::DOUBLE) / (stddev_samp(isFraud::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND oldbalanceOrg IS NOT NULL) * stddev_samp(oldbalanceOrg::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND oldbalanceOrg IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'isFraud' AS col_a, 'newbalanceOrig' AS col_b, CASE WHEN stddev_samp(isFraud::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND newbalanceOrig IS NOT NULL) > 0 AND stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND newbalanceOrig IS NOT NULL) > 0 THEN least(greatest(covar_samp(isFraud::DOUBLE, newbalanceOrig::DOUBLE) / (stddev_samp(isFraud::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND newbalanceOrig IS NOT NULL) * stddev_samp(newbalanceOrig::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND newbalanceOrig IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'isFraud' AS col_a, 'oldbalanceDest' AS col_b, CASE WHEN stddev_samp(isFraud::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND oldbalanceDest IS NOT NULL) > 0 AND stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND oldbalanceDest IS NOT NULL) > 0 THEN least(greatest(covar_samp(isFraud::DOUBLE, oldbalanceDest::DOUBLE) / (stddev_samp(isFraud::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND oldbalanceDest IS NOT NULL) * stddev_samp(oldbalanceDest::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND oldbalanceDest IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'isFraud' AS col_a, 'newbalanceDest' AS col_b, CASE WHEN stddev_samp(isFraud::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND newbalanceDest IS NOT NULL) > 0 AND stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND newbalanceDest IS NOT NULL) > 0 THEN least(greatest(covar_samp(isFraud::DOUBLE, newbalanceDest::DOUBLE) / (stddev_samp(isFraud::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND newbalanceDest IS NOT NULL) * stddev_samp(newbalanceDest::DOUBLE) FILTER (WHERE isFraud IS NOT NULL AND newbalanceDest IS NOT NULL)), -1.0), 1.0) END AS corr FROM loaded
UNION ALL
SELECT 'isFraud' AS col_a, 'isFraud' AS col_b, CASE WHEN var_samp(isFraud::DOUBLE) > 0 THEN 1.0 END AS corr FROM loaded
