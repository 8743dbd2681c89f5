-- Rows in and out of each serviced table once repeated borrowers are removed.
WITH bad AS (SELECT member_id FROM borrowers GROUP BY member_id HAVING count(*) > 1),
nbad AS (SELECT count(*) AS n FROM bad)
SELECT 'borrowers' AS table_name, (SELECT count(*) FROM borrowers) AS rows_in,
       (SELECT count(*) FROM borrowers WHERE member_id NOT IN (SELECT member_id FROM bad)) AS rows_out,
       (SELECT n FROM nbad) AS bad_members
UNION ALL
SELECT 'loan_book', (SELECT count(*) FROM loan_book),
       (SELECT count(*) FROM loan_book WHERE member_id NOT IN (SELECT member_id FROM bad)), (SELECT n FROM nbad)
UNION ALL
SELECT 'repayment_totals', (SELECT count(*) FROM repayment_totals), (SELECT count(*) FROM repayment_totals), (SELECT n FROM nbad)
UNION ALL
SELECT 'delinquency_records', (SELECT count(*) FROM delinquency_records),
       (SELECT count(*) FROM delinquency_records WHERE member_id NOT IN (SELECT member_id FROM bad)), (SELECT n FROM nbad)
UNION ALL
SELECT 'public_record_details', (SELECT count(*) FROM public_record_details),
       (SELECT count(*) FROM public_record_details WHERE member_id NOT IN (SELECT member_id FROM bad)), (SELECT n FROM nbad)
