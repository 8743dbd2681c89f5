-- The repayment table after merging the latest status messages: base rows at their latest ingest
-- date, updated or inserted from messages about known loans.
WITH rp AS (SELECT DISTINCT * FROM repayment_totals),
lt AS (
    SELECT rp.* FROM rp JOIN (SELECT loan_id, max(ingest_date) AS m FROM rp GROUP BY loan_id) x
      ON x.loan_id = rp.loan_id AND x.m = rp.ingest_date
),
base AS (SELECT * FROM lt WHERE loan_id IN (SELECT loan_id FROM lt GROUP BY loan_id HAVING count(*) = 1)),
first AS (SELECT DISTINCT ON (update_id) * FROM status_updates
    ORDER BY update_id, received_at NULLS FIRST, loan_id NULLS FIRST, reported_at NULLS FIRST, loan_status NULLS FIRST, payment_amount NULLS FIRST, total_payment_received NULLS FIRST, next_payment_date NULLS FIRST),
msg AS (SELECT * FROM first WHERE loan_id IN (SELECT loan_id FROM loan_book)),
lm AS (
    SELECT DISTINCT ON (loan_id) loan_id, total_payment_received, next_payment_date, reported_at
    FROM msg ORDER BY loan_id, reported_at DESC, update_id DESC
),
lp AS (
    SELECT DISTINCT ON (loan_id) loan_id, payment_amount
    FROM msg WHERE payment_amount IS NOT NULL ORDER BY loan_id, reported_at DESC, update_id DESC
)
SELECT coalesce(b.loan_id, lm.loan_id) AS loan_id, b.total_principal_received, b.total_intrest_received,
       b.total_late_fee_received, coalesce(lm.total_payment_received, b.total_payment_received) AS total_payment_received,
       coalesce(lp.payment_amount, b.last_payment_amount) AS last_payment_amount, b.last_payment_date,
       coalesce(lm.next_payment_date, b.next_payment_date) AS next_payment_date, lm.reported_at AS updated_at
FROM base b
FULL OUTER JOIN lm ON lm.loan_id = b.loan_id
LEFT JOIN lp ON lp.loan_id = coalesce(b.loan_id, lm.loan_id)
