-- Rows per sender-destination kind and label.
SELECT CASE WHEN length(nameOrig) > 0 AND length(nameDest) > 0 THEN substr(nameOrig, 1, 1) || '-' || substr(nameDest, 1, 1) END AS tx_type, isFraud, count(*) AS count FROM txns GROUP BY 1, 2
