WITH named AS (
    SELECT txn_id, step, type, amount,
           CASE WHEN left(trim(nameOrig, ' '), 1) IN ('c', 'm') THEN upper(left(trim(nameOrig, ' '), 1)) || substr(trim(nameOrig, ' '), 2)
                ELSE trim(nameOrig, ' ') END AS nameOrig,
           oldbalanceOrg, newbalanceOrig,
           CASE WHEN left(trim(nameDest, ' '), 1) IN ('c', 'm') THEN upper(left(trim(nameDest, ' '), 1)) || substr(trim(nameDest, ' '), 2)
                ELSE trim(nameDest, ' ') END AS nameDest,
           oldbalanceDest, newbalanceDest, isFraud
    FROM txns
)
SELECT min(txn_id) AS txn_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest,
       newbalanceDest, isFraud, count(*) - 1 AS copies_removed
FROM named
WHERE txn_id IS NOT NULL AND step IS NOT NULL AND amount >= 0 AND nameOrig <> '' AND nameDest <> '' AND isFraud IS NOT NULL
  AND type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
  AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL AND oldbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL
  AND NOT concat_ws(',', amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest) ILIKE '%nan%'
GROUP BY ALL
