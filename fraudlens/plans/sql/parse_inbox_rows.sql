-- Typed rows of the latest accepted delivery of each path, bound by header name.
WITH d AS (
  SELECT file_path, arrived_at, regexp_full_match(file_path, 'incoming/[^/]*[.]csv') AS taken
  FROM inbox_lines GROUP BY file_path, arrived_at
), ne AS (
  SELECT l.file_path, l.arrived_at, l.line_no, regexp_replace(l.line, '\r$', '') AS t
  FROM inbox_lines l JOIN d USING (file_path, arrived_at)
  WHERE d.taken AND length(regexp_replace(l.line, '\r$', '')) > 0
), h AS (
  SELECT file_path, arrived_at, min(line_no) AS hl, string_split(arg_min(t, line_no), ',') AS names
  FROM ne GROUP BY file_path, arrived_at
), dl AS (
  SELECT ne.file_path, ne.arrived_at, ne.line_no, string_split(ne.t, ',') AS f, h.names
  FROM ne JOIN h USING (file_path, arrived_at) WHERE ne.line_no > h.hl
), chk AS (
  SELECT file_path, arrived_at, line_no, len(f) > len(names) AS too_long,
         coalesce(CASE WHEN CASE WHEN length(f[list_position(names, 'txn_id')]) > 0 THEN f[list_position(names, 'txn_id')] END IS NOT NULL AND NOT regexp_full_match(CASE WHEN length(f[list_position(names, 'txn_id')]) > 0 THEN f[list_position(names, 'txn_id')] END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'txn_id' END, CASE WHEN CASE WHEN length(f[list_position(names, 'step')]) > 0 THEN f[list_position(names, 'step')] END IS NOT NULL AND NOT regexp_full_match(CASE WHEN length(f[list_position(names, 'step')]) > 0 THEN f[list_position(names, 'step')] END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'step' END, CASE WHEN CASE WHEN length(f[list_position(names, 'amount')]) > 0 THEN f[list_position(names, 'amount')] END IS NOT NULL AND NOT regexp_full_match(CASE WHEN length(f[list_position(names, 'amount')]) > 0 THEN f[list_position(names, 'amount')] END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'amount' END, CASE WHEN CASE WHEN length(f[list_position(names, 'oldbalanceOrg')]) > 0 THEN f[list_position(names, 'oldbalanceOrg')] END IS NOT NULL AND NOT regexp_full_match(CASE WHEN length(f[list_position(names, 'oldbalanceOrg')]) > 0 THEN f[list_position(names, 'oldbalanceOrg')] END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'oldbalanceOrg' END, CASE WHEN CASE WHEN length(f[list_position(names, 'newbalanceOrig')]) > 0 THEN f[list_position(names, 'newbalanceOrig')] END IS NOT NULL AND NOT regexp_full_match(CASE WHEN length(f[list_position(names, 'newbalanceOrig')]) > 0 THEN f[list_position(names, 'newbalanceOrig')] END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'newbalanceOrig' END, CASE WHEN CASE WHEN length(f[list_position(names, 'oldbalanceDest')]) > 0 THEN f[list_position(names, 'oldbalanceDest')] END IS NOT NULL AND NOT regexp_full_match(CASE WHEN length(f[list_position(names, 'oldbalanceDest')]) > 0 THEN f[list_position(names, 'oldbalanceDest')] END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'oldbalanceDest' END, CASE WHEN CASE WHEN length(f[list_position(names, 'newbalanceDest')]) > 0 THEN f[list_position(names, 'newbalanceDest')] END IS NOT NULL AND NOT regexp_full_match(CASE WHEN length(f[list_position(names, 'newbalanceDest')]) > 0 THEN f[list_position(names, 'newbalanceDest')] END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'newbalanceDest' END, CASE WHEN CASE WHEN length(f[list_position(names, 'isFraud')]) > 0 THEN f[list_position(names, 'isFraud')] END IS NOT NULL AND NOT regexp_full_match(CASE WHEN length(f[list_position(names, 'isFraud')]) > 0 THEN f[list_position(names, 'isFraud')] END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'isFraud' END, CASE WHEN CASE WHEN length(f[list_position(names, 'isFlaggedFraud')]) > 0 THEN f[list_position(names, 'isFlaggedFraud')] END IS NOT NULL AND NOT regexp_full_match(CASE WHEN length(f[list_position(names, 'isFlaggedFraud')]) > 0 THEN f[list_position(names, 'isFlaggedFraud')] END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'isFlaggedFraud' END) AS bad_col
  FROM dl
), pf AS (
  SELECT file_path, arrived_at, count(*) AS n,
         min(line_no) FILTER (WHERE too_long) AS long_line,
         min(line_no) FILTER (WHERE bad_col IS NOT NULL) AS bad_line,
         arg_min(bad_col, line_no) FILTER (WHERE bad_col IS NOT NULL) AS bad_name
  FROM chk GROUP BY file_path, arrived_at
), j AS (
  SELECT d.file_path, d.arrived_at, d.taken, pf.n, pf.long_line, pf.bad_line, pf.bad_name,
         list_filter(['step', 'type', 'amount', 'nameOrig', 'oldbalanceOrg', 'nameDest'], lambda x: NOT list_contains(coalesce(h.names, []::VARCHAR[]), x)) AS missing
  FROM d LEFT JOIN h USING (file_path, arrived_at) LEFT JOIN pf USING (file_path, arrived_at)
), r AS (
  SELECT *,
    CASE WHEN NOT taken THEN 'not a .csv file directly in incoming/'
         WHEN len(missing) > 0 THEN 'missing columns: ' || array_to_string(missing, ', ')
         WHEN long_line IS NOT NULL THEN 'more fields than the header on line ' || CAST(long_line AS VARCHAR)
         WHEN bad_line IS NOT NULL THEN 'not a number in column ' || bad_name || ' on line ' || CAST(bad_line AS VARCHAR)
    END AS reason
  FROM j
), status AS (
  SELECT file_path, arrived_at,
         CASE WHEN NOT taken THEN 'ignored' WHEN reason IS NOT NULL THEN 'rejected' ELSE 'accepted' END AS status,
         CASE WHEN taken THEN CAST(coalesce(n, 0) AS BIGINT) END AS data_rows,
         reason
  FROM r
), keep AS (
  SELECT file_path, arrived_at FROM (
    SELECT file_path, arrived_at, row_number() OVER (PARTITION BY file_path ORDER BY arrived_at DESC) AS k
    FROM status WHERE status = 'accepted') WHERE k = 1
), pl AS (
  SELECT dl.* FROM dl JOIN keep USING (file_path, arrived_at)
), parsed AS (
  SELECT file_path AS source_file, CAST(line_no AS INTEGER) AS line_no, arrived_at,
         coalesce(TRY_CAST(CASE WHEN length(f[list_position(names, 'txn_id')]) > 0 THEN f[list_position(names, 'txn_id')] END AS BIGINT), CAST(trunc(TRY_CAST(CASE WHEN length(f[list_position(names, 'txn_id')]) > 0 THEN f[list_position(names, 'txn_id')] END AS DOUBLE)) AS BIGINT)) AS txn_id, coalesce(TRY_CAST(CASE WHEN length(f[list_position(names, 'step')]) > 0 THEN f[list_position(names, 'step')] END AS BIGINT), CAST(trunc(TRY_CAST(CASE WHEN length(f[list_position(names, 'step')]) > 0 THEN f[list_position(names, 'step')] END AS DOUBLE)) AS BIGINT)) AS step, CASE WHEN length(f[list_position(names, 'type')]) > 0 THEN f[list_position(names, 'type')] END AS type, TRY_CAST(CASE WHEN length(f[list_position(names, 'amount')]) > 0 THEN f[list_position(names, 'amount')] END AS DOUBLE) AS amount, CASE WHEN length(f[list_position(names, 'nameOrig')]) > 0 THEN f[list_position(names, 'nameOrig')] END AS nameOrig, TRY_CAST(CASE WHEN length(f[list_position(names, 'oldbalanceOrg')]) > 0 THEN f[list_position(names, 'oldbalanceOrg')] END AS DOUBLE) AS oldbalanceOrg, TRY_CAST(CASE WHEN length(f[list_position(names, 'newbalanceOrig')]) > 0 THEN f[list_position(names, 'newbalanceOrig')] END AS DOUBLE) AS newbalanceOrig, CASE WHEN length(f[list_position(names, 'nameDest')]) > 0 THEN f[list_position(names, 'nameDest')] END AS nameDest, TRY_CAST(CASE WHEN length(f[list_position(names, 'oldbalanceDest')]) > 0 THEN f[list_position(names, 'oldbalanceDest')] END AS DOUBLE) AS oldbalanceDest, TRY_CAST(CASE WHEN length(f[list_position(names, 'newbalanceDest')]) > 0 THEN f[list_position(names, 'newbalanceDest')] END AS DOUBLE) AS newbalanceDest, coalesce(TRY_CAST(CASE WHEN length(f[list_position(names, 'isFraud')]) > 0 THEN f[list_position(names, 'isFraud')] END AS INTEGER), CAST(trunc(TRY_CAST(CASE WHEN length(f[list_position(names, 'isFraud')]) > 0 THEN f[list_position(names, 'isFraud')] END AS DOUBLE)) AS INTEGER)) AS isFraud,
         names
  FROM pl
)
SELECT source_file, line_no, arrived_at, txn_id, step, type, amount, nameOrig, oldbalanceOrg,
       newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest, isFraud
FROM parsed
