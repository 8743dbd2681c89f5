-- Repayment amounts with NULL replaced by the column mean over the whole table.
SELECT loan_id,
       coalesce(total_principal_received, (SELECT avg(total_principal_received) FROM repayment_totals)) AS total_principal_received,
       coalesce(total_intrest_received, (SELECT avg(total_intrest_received) FROM repayment_totals)) AS total_intrest_received,
       coalesce(total_late_fee_received, (SELECT avg(total_late_fee_received) FROM repayment_totals)) AS total_late_fee_received,
       coalesce(total_payment_received, (SELECT avg(total_payment_received) FROM repayment_totals)) AS total_payment_received,
       coalesce(last_payment_amount, (SELECT avg(last_payment_amount) FROM repayment_totals)) AS last_payment_amount,
       last_payment_date, next_payment_date, ingest_date
FROM repayment_totals
