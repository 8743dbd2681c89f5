-- Repayment totals of every extract row, keyed by loan only.
SELECT id AS loan_id, total_rec_prncp AS total_principal_received, total_rec_int AS total_intrest_received,
       total_rec_late_fee AS total_late_fee_received, total_pymnt AS total_payment_received,
       last_pymnt_amnt AS last_payment_amount, last_pymnt_d AS last_payment_date, next_pymnt_d AS next_payment_date
FROM loan_extract
