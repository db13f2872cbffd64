-- Rows per type and label.
SELECT type, isFraud, count(*) AS count FROM txns GROUP BY type, isFraud
