-- Repeat destinations and senders among frauds.
WITH d AS (SELECT nameDest, count(*) AS n FROM txns WHERE isFraud = 1 AND nameDest IS NOT NULL GROUP BY nameDest),
s AS (SELECT nameOrig, count(*) AS n FROM txns WHERE isFraud = 1 AND nameOrig IS NOT NULL GROUP BY nameOrig)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM d WHERE n >= 2) AS repeat_destinations,
       (SELECT CAST(coalesce(max(n), 0) AS BIGINT) FROM d) AS max_destination_frauds,
       (SELECT CAST(count(*) AS BIGINT) FROM s WHERE n >= 2) AS repeat_senders
