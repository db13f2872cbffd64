-- Joint histogram of log10(value + 1) in bins of 0.5 for each pair of money columns per label.
WITH loaded AS (
  SELECT txn_id, step, type, CASE WHEN CAST(amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE amount END AS amount,
         nameOrig, CASE WHEN CAST(oldbalanceOrg AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN CAST(newbalanceOrig AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceOrig END AS newbalanceOrig,
         nameDest, CASE WHEN CAST(oldbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN CAST(newbalanceDest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud
  FROM txns
), long AS (
  SELECT 'amount' AS col_x, 'oldbalanceOrg' AS col_y, isFraud, CAST(floor(CASE WHEN amount > -1 THEN log10(amount + 1) END / 0.5) AS BIGINT) AS bin_x, CAST(floor(CASE WHEN oldbalanceOrg > -1 THEN log10(oldbalanceOrg + 1) END / 0.5) AS BIGINT) AS bin_y FROM loaded
  UNION ALL
  SELECT 'amount' AS col_x, 'newbalanceOrig' AS col_y, isFraud, CAST(floor(CASE WHEN amount > -1 THEN log10(amount + 1) END / 0.5) AS BIGINT) AS bin_x, CAST(floor(CASE WHEN newbalanceOrig > -1 THEN log10(newbalanceOrig + 1) END / 0.5) AS BIGINT) AS bin_y FROM loaded
  UNION ALL
  SELECT 'amount' AS col_x, 'oldbalanceDest' AS col_y, isFraud, CAST(floor(CASE WHEN amount > -1 THEN log10(amount + 1) END / 0.5) AS BIGINT) AS bin_x, CAST(floor(CASE WHEN oldbalanceDest > -1 THEN log10(oldbalanceDest + 1) END / 0.5) AS BIGINT) AS bin_y FROM loaded
  UNION ALL
  SELECT 'amount' AS col_x, 'newbalanceDest' AS col_y, isFraud, CAST(floor(CASE WHEN amount > -1 THEN log10(amount + 1) END / 0.5) AS BIGINT) AS bin_x, CAST(floor(CASE WHEN newbalanceDest > -1 THEN log10(newbalanceDest + 1) END / 0.5) AS BIGINT) AS bin_y FROM loaded
  UNION ALL
  SELECT 'oldbalanceOrg' AS col_x, 'newbalanceOrig' AS col_y, isFraud, CAST(floor(CASE WHEN oldbalanceOrg > -1 THEN log10(oldbalanceOrg + 1) END / 0.5) AS BIGINT) AS bin_x, CAST(floor(CASE WHEN newbalanceOrig > -1 THEN log10(newbalanceOrig + 1) END / 0.5) AS BIGINT) AS bin_y FROM loaded
  UNION ALL
  SELECT 'oldbalanceOrg' AS col_x, 'oldbalanceDest' AS col_y, isFraud, CAST(floor(CASE WHEN oldbalanceOrg > -1 THEN log10(oldbalanceOrg + 1) END / 0.5) AS BIGINT) AS bin_x, CAST(floor(CASE WHEN oldbalanceDest > -1 THEN log10(oldbalanceDest + 1) END / 0.5) AS BIGINT) AS bin_y FROM loaded
  UNION ALL
  SELECT 'oldbalanceOrg' AS col_x, 'newbalanceDest' AS col_y, isFraud, CAST(floor(CASE WHEN oldbalanceOrg > -1 THEN log10(oldbalanceOrg + 1) END / 0.5) AS BIGINT) AS bin_x, CAST(floor(CASE WHEN newbalanceDest > -1 THEN log10(newbalanceDest + 1) END / 0.5) AS BIGINT) AS bin_y FROM loaded
  UNION ALL
  SELECT 'newbalanceOrig' AS col_x, 'oldbalanceDest' AS col_y, isFraud, CAST(floor(CASE WHEN newbalanceOrig > -1 THEN log10(newbalanceOrig + 1) END / 0.5) AS BIGINT) AS bin_x, CAST(floor(CASE WHEN oldbalanceDest > -1 THEN log10(oldbalanceDest + 1) END / 0.5) AS BIGINT) AS bin_y FROM loaded
  UNION ALL
  SELECT 'newbalanceOrig' AS col_x, 'newbalanceDest' AS col_y, isFraud, CAST(floor(CASE WHEN newbalanceOrig > -1 THEN log10(newbalanceOrig + 1) END / 0.5) AS BIGINT) AS bin_x, CAST(floor(CASE WHEN newbalanceDest > -1 THEN log10(newbalanceDest + 1) END / 0.5) AS BIGINT) AS bin_y FROM loaded
  UNION ALL
  SELECT 'oldbalanceDest' AS col_x, 'newbalanceDest' AS col_y, isFraud, CAST(floor(CASE WHEN oldbalanceDest > -1 THEN log10(oldbalanceDest + 1) END / 0.5) AS BIGINT) AS bin_x, CAST(floor(CASE WHEN newbalanceDest > -1 THEN log10(newbalanceDest + 1) END / 0.5) AS BIGINT) AS bin_y FROM loaded
)
SELECT col_x, col_y, isFraud, bin_x, bin_y, count(*) AS count
FROM long WHERE bin_x IS NOT NULL AND bin_y IS NOT NULL GROUP BY 1, 2, 3, 4, 5
