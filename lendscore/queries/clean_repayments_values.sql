-- Cleaned repayment rows without the load time: amounts required, zero totals repaired or dropped,
-- zero dates blanked.
WITH s AS {{split_repayments}},
k AS (
    SELECT * FROM s
    WHERE total_principal_received IS NOT NULL AND NOT isnan(total_principal_received)
      AND total_intrest_received IS NOT NULL AND NOT isnan(total_intrest_received)
      AND total_late_fee_received IS NOT NULL AND NOT isnan(total_late_fee_received)
      AND total_payment_received IS NOT NULL AND NOT isnan(total_payment_received)
      AND last_payment_amount IS NOT NULL AND NOT isnan(last_payment_amount)
),
f AS (
    SELECT * REPLACE (
        CASE WHEN total_payment_received = 0 AND total_principal_received <> 0
             THEN total_principal_received + total_intrest_received + total_late_fee_received
             ELSE total_payment_received END AS total_payment_received)
    FROM k
)
SELECT loan_id, total_principal_received, total_intrest_received, total_late_fee_received, total_payment_received,
       last_payment_amount,
       CASE WHEN TRY_CAST(last_payment_date AS DOUBLE) = 0 THEN NULL ELSE last_payment_date END AS last_payment_date,
       CASE WHEN TRY_CAST(next_payment_date AS DOUBLE) = 0 THEN NULL ELSE next_payment_date END AS next_payment_date
FROM f WHERE total_payment_received <> 0
