-- NULLs per column of the eight tables of the data set.
SELECT 'loan_extract' AS table_name, column_name, null_count, (SELECT count(*) FROM loan_extract) AS row_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM loan_extract) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL SELECT 'borrowers', column_name, null_count, (SELECT count(*) FROM borrowers)
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM borrowers) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL SELECT 'loan_book', column_name, null_count, (SELECT count(*) FROM loan_book)
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM loan_book) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL SELECT 'repayment_totals', column_name, null_count, (SELECT count(*) FROM repayment_totals)
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM repayment_totals) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL SELECT 'delinquency_records', column_name, null_count, (SELECT count(*) FROM delinquency_records)
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM delinquency_records) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL SELECT 'public_record_details', column_name, null_count, (SELECT count(*) FROM public_record_details)
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM public_record_details) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL SELECT 'status_updates', column_name, null_count, (SELECT count(*) FROM status_updates)
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM status_updates) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL SELECT 'scorecards', column_name, null_count, (SELECT count(*) FROM scorecards)
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM scorecards) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
