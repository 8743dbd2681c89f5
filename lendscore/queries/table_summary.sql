-- Row count, column count, position, name and SQL type of every column of the eight tables.
WITH cols AS (
    SELECT table_name, ordinal_position AS position, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
                          WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP' THEN 'timestamp'
                          ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('loan_extract', 'borrowers', 'loan_book', 'repayment_totals', 'delinquency_records',
                         'public_record_details', 'status_updates', 'scorecards')
),
counts AS (
    SELECT 'loan_extract' AS table_name, count(*) AS row_count FROM loan_extract
    UNION ALL SELECT 'borrowers', count(*) FROM borrowers
    UNION ALL SELECT 'loan_book', count(*) FROM loan_book
    UNION ALL SELECT 'repayment_totals', count(*) FROM repayment_totals
    UNION ALL SELECT 'delinquency_records', count(*) FROM delinquency_records
    UNION ALL SELECT 'public_record_details', count(*) FROM public_record_details
    UNION ALL SELECT 'status_updates', count(*) FROM status_updates
    UNION ALL SELECT 'scorecards', count(*) FROM scorecards
)
SELECT c.table_name, n.row_count, CAST(count(*) OVER (PARTITION BY c.table_name) AS INTEGER) AS column_count,
       CAST(c.position AS INTEGER) AS position, c.column_name, c.data_type
FROM cols c JOIN counts n ON n.table_name = c.table_name
