-- Per transaction, the sender's transactions whose step lies in the last six hours.
SELECT a.txn_id, a.nameOrig, a.step,
       (SELECT count(*) FROM txns b
         WHERE b.nameOrig = a.nameOrig AND b.step BETWEEN a.step - 5 AND a.step) AS tx_count_hours
FROM txns a
WHERE a.nameOrig IS NOT NULL AND a.step IS NOT NULL
