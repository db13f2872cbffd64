-- For every history transaction, earlier transactions and frauds between the same sender and destination.
SELECT r.txn_id, r.step, r.nameOrig, r.nameDest, r.isFraud,
       (SELECT count(*) FROM txns h WHERE h.nameOrig = r.nameOrig AND h.nameDest = r.nameDest
          AND h.step < r.step) AS prior_pair_txns,
       (SELECT count(*) FROM txns h WHERE h.nameOrig = r.nameOrig AND h.nameDest = r.nameDest
          AND h.step < r.step AND h.isFraud = 1) AS prior_pair_frauds
FROM txns r
