-- Loan columns of every extract row.
WITH k AS {{keyed_extract}}
SELECT id AS loan_id, member_id, loan_amnt AS loan_amount, funded_amnt AS funded_amount, term AS loan_term_months,
       int_rate AS intrest_rate, installment AS monthly_installment, issue_d AS issue_date, loan_status,
       purpose AS loan_purpose, title AS loan_title
FROM k
