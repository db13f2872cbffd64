-- Shape and column types of the loaded history.
SELECT 'txn_id' AS column_name, CAST(1 AS INTEGER) AS position, 'bigint' AS data_type, (SELECT count(*) FROM txns) AS row_count, CAST(11 AS INTEGER) AS column_count
UNION ALL
SELECT 'step' AS column_name, CAST(2 AS INTEGER) AS position, 'bigint' AS data_type, (SELECT count(*) FROM txns) AS row_count, CAST(11 AS INTEGER) AS column_count
UNION ALL
SELECT 'type' AS column_name, CAST(3 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM txns) AS row_count, CAST(11 AS INTEGER) AS column_count
UNION ALL
SELECT 'amount' AS column_name, CAST(4 AS INTEGER) AS position, 'double' AS data_type, (SELECT count(*) FROM txns) AS row_count, CAST(11 AS INTEGER) AS column_count
UNION ALL
SELECT 'nameOrig' AS column_name, CAST(5 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM txns) AS row_count, CAST(11 AS INTEGER) AS column_count
UNION ALL
SELECT 'oldbalanceOrg' AS column_name, CAST(6 AS INTEGER) AS position, 'double' AS data_type, (SELECT count(*) FROM txns) AS row_count, CAST(11 AS INTEGER) AS column_count
UNION ALL
SELECT 'newbalanceOrig' AS column_name, CAST(7 AS INTEGER) AS position, 'double' AS data_type, (SELECT count(*) FROM txns) AS row_count, CAST(11 AS INTEGER) AS column_count
UNION ALL
SELECT 'nameDest' AS column_name, CAST(8 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM txns) AS row_count, CAST(11 AS INTEGER) AS column_count
UNION ALL
SELECT 'oldbalanceDest' AS column_name, CAST(9 AS INTEGER) AS position, 'double' AS data_type, (SELECT count(*) FROM txns) AS row_count, CAST(11 AS INTEGER) AS column_count
UNION ALL
SELECT 'newbalanceDest' AS column_name, CAST(10 AS INTEGER) AS position, 'double' AS data_type, (SELECT count(*) FROM txns) AS row_count, CAST(11 AS INTEGER) AS column_count
UNION ALL
SELECT 'isFraud' AS column_name, CAST(11 AS INTEGER) AS position, 'int' AS data_type, (SELECT count(*) FROM txns) AS row_count, CAST(11 AS INTEGER) AS column_count
