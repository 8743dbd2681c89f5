-- Row-count and required-column checks of the five serviced tables.
WITH req AS (
    SELECT * FROM (VALUES
        ('borrowers', 'member_id'), ('borrowers', 'home_ownership'), ('borrowers', 'grade'), ('borrowers', 'sub_grade'),
        ('borrowers', 'total_high_credit_limit'),
        ('loan_book', 'loan_id'), ('loan_book', 'member_id'), ('loan_book', 'funded_amount'),
        ('loan_book', 'monthly_installment'), ('loan_book', 'loan_status'),
        ('repayment_totals', 'loan_id'), ('repayment_totals', 'total_payment_received'), ('repayment_totals', 'last_payment_amount'),
        ('delinquency_records', 'member_id'), ('delinquency_records', 'delinq_2yrs'),
        ('public_record_details', 'member_id'), ('public_record_details', 'pub_rec'),
        ('public_record_details', 'pub_rec_bankruptcies'), ('public_record_details', 'inq_last_6mths')
    ) t(table_name, column_name)
),
missing AS (
    SELECT r.table_name, count(*) FILTER (WHERE ic.column_name IS NULL) AS n
    FROM req r LEFT JOIN information_schema.columns ic ON ic.table_name = r.table_name AND ic.column_name = r.column_name
    GROUP BY r.table_name
),
rows AS (
    SELECT 'borrowers' AS table_name, count(*) AS n FROM borrowers
    UNION ALL SELECT 'loan_book', count(*) FROM loan_book
    UNION ALL SELECT 'repayment_totals', count(*) FROM repayment_totals
    UNION ALL SELECT 'delinquency_records', count(*) FROM delinquency_records
    UNION ALL SELECT 'public_record_details', count(*) FROM public_record_details
)
SELECT table_name, 'min_rows' AS check_name, n AS observed, n >= 1 AS passed FROM rows
UNION ALL SELECT table_name, 'required_columns', n, n = 0 FROM missing
