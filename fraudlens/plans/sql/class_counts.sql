-- Rows per label value and their share.
SELECT isFraud, count(*) AS count, count(*) / (SELECT count(*) FROM txns) AS share FROM txns GROUP BY isFraud
