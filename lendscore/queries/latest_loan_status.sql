-- Per loan: the status in its latest message by (reported_at, update_id) among first deliveries.
WITH m AS (
    SELECT DISTINCT ON (update_id) * FROM status_updates
    ORDER BY update_id, received_at NULLS FIRST, loan_id NULLS FIRST, reported_at NULLS FIRST, loan_status NULLS FIRST,
             payment_amount NULLS FIRST, total_payment_received NULLS FIRST, next_payment_date NULLS FIRST
)
SELECT DISTINCT ON (loan_id) loan_id, loan_status FROM m ORDER BY loan_id, reported_at DESC, update_id DESC
