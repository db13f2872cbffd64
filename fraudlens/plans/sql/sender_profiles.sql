WITH rows AS (
    SELECT nameOrig, step, CASE WHEN CAST(amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE amount END AS amount FROM txns
    UNION ALL
    SELECT nameOrig, step, CASE WHEN CAST(amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE amount END FROM new_txns
), logs AS (
    SELECT nameOrig, step, CASE WHEN amount > -1 THEN ln(1 + amount) END AS x FROM rows WHERE nameOrig IS NOT NULL
)
SELECT nameOrig, count(*) AS tx_count, sum(x) AS cum_amount_sent, avg(x) AS sender_mean,
       CASE WHEN count(x) > 1 AND min(x) < max(x) THEN stddev_samp(x) ELSE 1 END AS sender_std, max(step) AS last_step
FROM logs GROUP BY nameOrig
