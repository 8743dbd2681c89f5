-- Each distinct message's payment, filled from the loan's latest earlier message that has one.
WITH m AS (
    SELECT DISTINCT ON (update_id) update_id, loan_id, reported_at, payment_amount FROM status_updates
    ORDER BY update_id, received_at NULLS FIRST, loan_id NULLS FIRST, reported_at NULLS FIRST, loan_status NULLS FIRST, payment_amount NULLS FIRST, total_payment_received NULLS FIRST, next_payment_date NULLS FIRST
),
w AS (
    SELECT update_id, loan_id, reported_at, payment_amount,
           last_value(payment_amount IGNORE NULLS) OVER (
               PARTITION BY loan_id ORDER BY reported_at, update_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM m
)
SELECT update_id, loan_id, reported_at, coalesce(payment_amount, prev) AS payment_amount,
       (payment_amount IS NULL AND prev IS NOT NULL) AS filled
FROM w
