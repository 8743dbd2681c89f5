-- Scores of the extract chain: cleaned tables without quarantined borrowers, stepped sub-grade
-- points and suffix home matching, weighted and graded as the portfolio scores.
WITH cc AS {{clean_customers_values}},
cl AS {{clean_loans_values}},
r AS {{clean_repayments_values}},
cd AS {{clean_defaulters}},
ce AS {{record_details}},
bad AS {{quarantine_members}},
sg AS {{subgrade_pairs}},
c AS (SELECT * FROM cc WHERE member_id NOT IN (SELECT member_id FROM bad)),
l AS (SELECT * FROM cl WHERE member_id NOT IN (SELECT member_id FROM bad)),
dq AS (SELECT * FROM cd WHERE member_id NOT IN (SELECT member_id FROM bad)),
dt AS (SELECT * FROM ce WHERE member_id NOT IN (SELECT member_id FROM bad)),
x AS (
    SELECT l.member_id,
           CAST(r.last_payment_amount AS DECIMAL(18,2)) AS p, CAST(l.monthly_installment AS DECIMAL(18,2)) AS i,
           CAST(r.total_payment_received AS DECIMAL(18,2)) AS t, CAST(l.funded_amount AS DECIMAL(18,2)) AS f
    FROM r JOIN l ON r.loan_id = l.loan_id
),
ph AS (
    SELECT member_id,
           CASE WHEN p IS NULL OR i IS NULL THEN 0 WHEN p < i THEN 100 WHEN p = i THEN 500
                WHEN p <= i * 1.5 THEN 650 ELSE 800 END AS last_payment_pts,
           CASE WHEN t >= f * 0.5 THEN 650 WHEN t < f * 0.5 AND t > 0 THEN 500 WHEN t IS NULL OR t = 0 THEN 0 END AS total_payment_pts
    FROM x
),
dh AS (
    SELECT ph.*,
           CASE WHEN dq.delinq_2yrs IS NULL OR dq.delinq_2yrs > 5 THEN 750 WHEN dq.delinq_2yrs = 0 THEN 800
                WHEN dq.delinq_2yrs IN (1, 2) THEN 250 WHEN dq.delinq_2yrs IN (3, 4, 5) THEN 100 END AS delinq_pts,
           CASE WHEN dt.pub_rec IS NULL OR dt.pub_rec > 5 THEN 100 WHEN dt.pub_rec = 0 THEN 800
                WHEN dt.pub_rec IN (1, 2) THEN 250 WHEN dt.pub_rec IN (3, 4, 5) THEN 100 END AS public_records_pts,
           CASE WHEN dt.pub_rec_bankruptcies IS NULL OR dt.pub_rec_bankruptcies > 5 THEN 100 WHEN dt.pub_rec_bankruptcies = 0 THEN 800
                WHEN dt.pub_rec_bankruptcies IN (1, 2) THEN 250 WHEN dt.pub_rec_bankruptcies IN (3, 4, 5) THEN 100 END AS bankruptcies_pts,
           CASE WHEN dt.inq_last_6mths IS NULL OR dt.inq_last_6mths > 5 THEN 0 WHEN dt.inq_last_6mths = 0 THEN 800
                WHEN dt.inq_last_6mths IN (1, 2) THEN 250 WHEN dt.inq_last_6mths IN (3, 4, 5) THEN 100 END AS enq_pts
    FROM dt JOIN dq ON dq.member_id = dt.member_id JOIN ph ON ph.member_id = dt.member_id
),
fh AS (
    SELECT dh.*,
           CASE WHEN lower(l.loan_status) LIKE '%fully paid%' THEN 800 WHEN lower(l.loan_status) LIKE '%current%' THEN 500
                WHEN lower(l.loan_status) LIKE '%in grace period%' THEN 250
                WHEN lower(l.loan_status) LIKE '%late (16-30 days)%' OR lower(l.loan_status) LIKE '%late (31-120 days)%' THEN 100
                ELSE 0 END AS loan_status_pts,
           CASE WHEN c.home_ownership IS NULL THEN 100 WHEN lower(c.home_ownership) LIKE '%own' THEN 800
                WHEN lower(c.home_ownership) LIKE '%rent' THEN 500 WHEN lower(c.home_ownership) LIKE '%mortgage' THEN 250
                WHEN lower(c.home_ownership) LIKE '%any' THEN 100 END AS home_pts,
           CASE WHEN l.funded_amount IS NULL OR c.total_high_credit_limit IS NULL THEN 0
                WHEN CAST(l.funded_amount AS DECIMAL(18,2)) <= CAST(c.total_high_credit_limit AS DECIMAL(18,2)) * 0.10 THEN 800
                WHEN CAST(l.funded_amount AS DECIMAL(18,2)) <= CAST(c.total_high_credit_limit AS DECIMAL(18,2)) * 0.20 THEN 650
                WHEN CAST(l.funded_amount AS DECIMAL(18,2)) <= CAST(c.total_high_credit_limit AS DECIMAL(18,2)) * 0.30 THEN 500
                WHEN CAST(l.funded_amount AS DECIMAL(18,2)) <= CAST(c.total_high_credit_limit AS DECIMAL(18,2)) * 0.50 THEN 250
                WHEN CAST(l.funded_amount AS DECIMAL(18,2)) <= CAST(c.total_high_credit_limit AS DECIMAL(18,2)) * 0.70 THEN 100
                ELSE 0 END AS credit_limit_pts,
           CAST(CASE WHEN s.g IS NOT NULL THEN s.stepped_pts WHEN c.grade IN ('F', 'G') THEN 0 END AS DECIMAL(10,2)) AS grade_pts
    FROM dh JOIN l ON l.member_id = dh.member_id JOIN c ON c.member_id = dh.member_id
    LEFT JOIN sg s ON s.g = c.grade AND s.sg = c.sub_grade
),
parts AS (
    SELECT member_id,
           CAST(0.20 * (last_payment_pts + total_payment_pts) AS DECIMAL(18,4)) AS payment_history_pts,
           CAST(0.45 * (delinq_pts + public_records_pts + bankruptcies_pts + enq_pts) AS DECIMAL(18,4)) AS defaulters_history_pts,
           CAST(0.35 * (loan_status_pts + home_pts + credit_limit_pts + grade_pts) AS DECIMAL(18,4)) AS financial_health_pts
    FROM fh
),
s AS (SELECT *, CAST(payment_history_pts + defaulters_history_pts + financial_health_pts AS DECIMAL(18,4)) AS loan_score FROM parts)
SELECT member_id, payment_history_pts, defaulters_history_pts, financial_health_pts, loan_score,
       CASE WHEN loan_score > 2500 THEN 'A' WHEN loan_score > 2000 THEN 'B' WHEN loan_score > 1500 THEN 'C'
            WHEN loan_score > 1000 THEN 'D' WHEN loan_score > 750 THEN 'E' WHEN loan_score IS NOT NULL THEN 'F' END AS loan_final_grade
FROM s
