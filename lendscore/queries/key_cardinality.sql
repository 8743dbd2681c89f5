-- Row counts against exact distinct non-NULL key counts.
WITH k AS {{keyed_extract}}
SELECT 'loan_extract' AS table_name, 'id' AS key_column, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM k
UNION ALL SELECT 'loan_extract', 'member_id', count(*), count(DISTINCT member_id) FROM k
UNION ALL SELECT 'borrowers', 'member_id', count(*), count(DISTINCT member_id) FROM borrowers
UNION ALL SELECT 'loan_book', 'loan_id', count(*), count(DISTINCT loan_id) FROM loan_book
UNION ALL SELECT 'loan_book', 'member_id', count(*), count(DISTINCT member_id) FROM loan_book
UNION ALL SELECT 'repayment_totals', 'loan_id', count(*), count(DISTINCT loan_id) FROM repayment_totals
UNION ALL SELECT 'status_updates', 'update_id', count(*), count(DISTINCT update_id) FROM status_updates
UNION ALL SELECT 'status_updates', 'loan_id', count(*), count(DISTINCT loan_id) FROM status_updates
