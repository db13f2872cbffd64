-- Destination fraud counts with each fraud weighted by the distinct history steps at or after it.
WITH s AS (SELECT DISTINCT step FROM txns WHERE step IS NOT NULL),
w AS (SELECT a.step, count(*) AS weight FROM s a JOIN s b ON b.step >= a.step GROUP BY a.step),
f AS (SELECT t.nameDest, sum(w.weight) AS n FROM txns t JOIN w ON t.step = w.step
      WHERE t.isFraud = 1 AND t.nameDest IS NOT NULL GROUP BY t.nameDest)
SELECT r.txn_id, r.nameDest, CAST(CASE WHEN coalesce(f.n, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_repeat_perpetrator,
       CAST(coalesce(f.n, 0) AS BIGINT) AS fraud_count_orig
FROM new_txns r LEFT JOIN f ON r.nameDest = f.nameDest
