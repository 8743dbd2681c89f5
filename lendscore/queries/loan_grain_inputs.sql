-- One row per scorable loan with every rule input: repeated borrowers removed, exact copies
-- counted once, loans and borrowers with differing rows left out, latest repayment row per loan.
WITH bad AS (SELECT member_id FROM borrowers GROUP BY member_id HAVING count(*) > 1),
c AS (SELECT * FROM borrowers WHERE member_id NOT IN (SELECT member_id FROM bad)),
lb AS (SELECT DISTINCT * FROM loan_book),
lb1 AS (SELECT * FROM lb WHERE loan_id IN (SELECT loan_id FROM lb GROUP BY loan_id HAVING count(*) = 1)),
dq AS (SELECT DISTINCT * FROM delinquency_records WHERE member_id IN (SELECT member_id FROM c)),
dq1 AS (SELECT * FROM dq WHERE member_id IN (SELECT member_id FROM dq GROUP BY member_id HAVING count(*) = 1)),
dt AS (SELECT DISTINCT * FROM public_record_details WHERE member_id IN (SELECT member_id FROM c)),
dt1 AS (SELECT * FROM dt WHERE member_id IN (SELECT member_id FROM dt GROUP BY member_id HAVING count(*) = 1)),
rp AS (SELECT DISTINCT * FROM repayment_totals),
rl AS (
    SELECT rp.* FROM rp
    JOIN (SELECT loan_id, max(ingest_date) AS m FROM rp GROUP BY loan_id) x
      ON x.loan_id = rp.loan_id AND x.m = rp.ingest_date
),
rl1 AS (SELECT * FROM rl WHERE loan_id IN (SELECT loan_id FROM rl GROUP BY loan_id HAVING count(*) = 1))
SELECT l.loan_id, l.member_id, l.funded_amount, l.monthly_installment, l.loan_status, l.loan_purpose, l.issue_date,
       r.last_payment_amount, r.total_payment_received,
       c.home_ownership, c.total_high_credit_limit, c.grade, c.sub_grade,
       dq1.delinq_2yrs, dt1.pub_rec, dt1.pub_rec_bankruptcies, dt1.inq_last_6mths
FROM lb1 l
JOIN rl1 r ON r.loan_id = l.loan_id
JOIN c ON c.member_id = l.member_id
JOIN dq1 ON dq1.member_id = l.member_id
JOIN dt1 ON dt1.member_id = l.member_id
