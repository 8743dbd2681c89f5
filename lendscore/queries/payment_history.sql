-- Payment points of every (repayment row, loan row) pair after removing repeated borrowers.
WITH bad AS (SELECT member_id FROM borrowers GROUP BY member_id HAVING count(*) > 1),
l AS (SELECT * FROM loan_book WHERE member_id NOT IN (SELECT member_id FROM bad)),
x AS (
    SELECT l.member_id,
           CAST(r.last_payment_amount AS DECIMAL(18,2)) AS p,
           CAST(l.monthly_installment AS DECIMAL(18,2)) AS i,
           CAST(r.total_payment_received AS DECIMAL(18,2)) AS t,
           CAST(l.funded_amount AS DECIMAL(18,2)) AS f
    FROM repayment_totals r JOIN l ON r.loan_id = l.loan_id
)
SELECT member_id,
       CASE WHEN p IS NULL OR i IS NULL THEN 0
            WHEN p < i THEN 100
            WHEN p = i THEN 500
            WHEN p <= i * 1.5 THEN 650
            ELSE 800 END AS last_payment_pts,
       CASE WHEN t >= f * 0.5 THEN 650
            WHEN t < f * 0.5 AND t > 0 THEN 500
            WHEN t IS NULL OR t = 0 THEN 0 END AS total_payment_pts
FROM x
