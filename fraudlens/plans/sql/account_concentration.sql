-- The ten senders and ten destinations with the most rows and their share of all rows.
WITH s AS (
  SELECT 'sender' AS role, nameOrig AS account, count(*) AS rows FROM txns
  WHERE nameOrig IS NOT NULL GROUP BY nameOrig ORDER BY rows DESC, account LIMIT 10
), d AS (
  SELECT 'destination' AS role, nameDest AS account, count(*) AS rows FROM txns
  WHERE nameDest IS NOT NULL GROUP BY nameDest ORDER BY rows DESC, account LIMIT 10
), u AS (SELECT * FROM s UNION ALL SELECT * FROM d)
SELECT role, CAST(row_number() OVER (PARTITION BY role ORDER BY rows DESC, account) AS INTEGER) AS rank,
       account, rows, rows / (SELECT count(*) FROM txns) AS share
FROM u
