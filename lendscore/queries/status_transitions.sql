-- Moves between consecutive statuses of the same loan (first deliveries, ordered by reported_at then
-- update_id), NULL being a status; pairs that do not change are left out.
WITH m AS (
    SELECT DISTINCT ON (update_id) * FROM status_updates
    ORDER BY update_id, received_at NULLS FIRST, loan_id NULLS FIRST, reported_at NULLS FIRST, loan_status NULLS FIRST,
             payment_amount NULLS FIRST, total_payment_received NULLS FIRST, next_payment_date NULLS FIRST
),
p AS (
    SELECT loan_id, loan_status AS to_status,
           lag(loan_status) OVER (PARTITION BY loan_id ORDER BY reported_at, update_id) AS from_status,
           row_number() OVER (PARTITION BY loan_id ORDER BY reported_at, update_id) AS n
    FROM m
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT loan_id) AS loans
FROM p WHERE n > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
