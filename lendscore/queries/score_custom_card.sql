-- Borrower-grain scores under every valid card of the scorecards table, with the card's points,
-- weights, sub-grade style, home matching and cut-offs.
WITH bad AS (SELECT member_id FROM borrowers GROUP BY member_id HAVING count(*) > 1),
c AS (SELECT * FROM borrowers WHERE member_id NOT IN (SELECT member_id FROM bad)),
l AS (SELECT * FROM loan_book WHERE member_id NOT IN (SELECT member_id FROM bad)),
dq AS (SELECT * FROM delinquency_records WHERE member_id NOT IN (SELECT member_id FROM bad)),
dt AS (SELECT * FROM public_record_details WHERE member_id NOT IN (SELECT member_id FROM bad)),
cards AS (
    SELECT * FROM scorecards
    WHERE payment_weight + default_weight + financial_weight BETWEEN 0.99 AND 1.01
      AND grade_a_above >= grade_b_above AND grade_b_above >= grade_c_above
      AND grade_c_above >= grade_d_above AND grade_d_above >= grade_e_above
),
ph AS (
    SELECT l.member_id,
           CAST(r.last_payment_amount AS DECIMAL(18,2)) AS p, CAST(l.monthly_installment AS DECIMAL(18,2)) AS i,
           CAST(r.total_payment_received AS DECIMAL(18,2)) AS t, CAST(l.funded_amount AS DECIMAL(18,2)) AS f
    FROM repayment_totals r JOIN l ON r.loan_id = l.loan_id
),
combo AS (
    SELECT ph.*, dq.delinq_2yrs, dt.pub_rec, dt.pub_rec_bankruptcies, dt.inq_last_6mths,
           l.loan_status, CAST(l.funded_amount AS DECIMAL(18,2)) AS funded,
           CAST(c.total_high_credit_limit AS DECIMAL(18,2)) AS lim, c.home_ownership, c.grade, c.sub_grade
    FROM dt JOIN dq ON dq.member_id = dt.member_id JOIN ph ON ph.member_id = dt.member_id
    JOIN l ON l.member_id = dt.member_id JOIN c ON c.member_id = dt.member_id
),
pts AS (
    SELECT k.card, x.member_id, k.payment_weight, k.default_weight, k.financial_weight,
           k.grade_a_above, k.grade_b_above, k.grade_c_above, k.grade_d_above, k.grade_e_above,
           CASE WHEN p IS NULL OR i IS NULL THEN k.unacceptable_pts WHEN p < i THEN k.very_bad_pts WHEN p = i THEN k.good_pts
                WHEN p <= i * 1.5 THEN k.very_good_pts ELSE k.excellent_pts END AS r1,
           CASE WHEN t >= f * 0.5 THEN k.very_good_pts WHEN t < f * 0.5 AND t > 0 THEN k.good_pts
                WHEN t IS NULL OR t = 0 THEN k.unacceptable_pts END AS r2,
           CASE WHEN delinq_2yrs IS NULL OR delinq_2yrs > 5 THEN k.heavy_delinq_pts WHEN delinq_2yrs = 0 THEN k.excellent_pts
                WHEN delinq_2yrs IN (1, 2) THEN k.bad_pts WHEN delinq_2yrs IN (3, 4, 5) THEN k.very_bad_pts END AS r3,
           CASE WHEN pub_rec IS NULL OR pub_rec > 5 THEN k.very_bad_pts WHEN pub_rec = 0 THEN k.excellent_pts
                WHEN pub_rec IN (1, 2) THEN k.bad_pts WHEN pub_rec IN (3, 4, 5) THEN k.very_bad_pts END AS r4,
           CASE WHEN pub_rec_bankruptcies IS NULL OR pub_rec_bankruptcies > 5 THEN k.very_bad_pts
                WHEN pub_rec_bankruptcies = 0 THEN k.excellent_pts WHEN pub_rec_bankruptcies IN (1, 2) THEN k.bad_pts
                WHEN pub_rec_bankruptcies IN (3, 4, 5) THEN k.very_bad_pts END AS r5,
           CASE WHEN inq_last_6mths IS NULL OR inq_last_6mths > 5 THEN k.unacceptable_pts WHEN inq_last_6mths = 0 THEN k.excellent_pts
                WHEN inq_last_6mths IN (1, 2) THEN k.bad_pts WHEN inq_last_6mths IN (3, 4, 5) THEN k.very_bad_pts END AS r6,
           CASE WHEN lower(loan_status) LIKE '%fully paid%' THEN k.excellent_pts WHEN lower(loan_status) LIKE '%current%' THEN k.good_pts
                WHEN lower(loan_status) LIKE '%in grace period%' THEN k.bad_pts
                WHEN lower(loan_status) LIKE '%late (16-30 days)%' OR lower(loan_status) LIKE '%late (31-120 days)%' THEN k.very_bad_pts
                ELSE k.unacceptable_pts END AS r7,
           CASE WHEN home_ownership IS NULL THEN k.very_bad_pts
                WHEN k.home_match = 'contains' THEN
                    CASE WHEN lower(home_ownership) LIKE '%own%' THEN k.excellent_pts WHEN lower(home_ownership) LIKE '%rent%' THEN k.good_pts
                         WHEN lower(home_ownership) LIKE '%mortgage%' THEN k.bad_pts WHEN lower(home_ownership) LIKE '%any%' THEN k.very_bad_pts END
                ELSE
                    CASE WHEN lower(home_ownership) LIKE '%own' THEN k.excellent_pts WHEN lower(home_ownership) LIKE '%rent' THEN k.good_pts
                         WHEN lower(home_ownership) LIKE '%mortgage' THEN k.bad_pts WHEN lower(home_ownership) LIKE '%any' THEN k.very_bad_pts END
           END AS r8,
           CASE WHEN funded IS NULL OR lim IS NULL THEN k.unacceptable_pts WHEN funded <= lim * 0.10 THEN k.excellent_pts
                WHEN funded <= lim * 0.20 THEN k.very_good_pts WHEN funded <= lim * 0.30 THEN k.good_pts
                WHEN funded <= lim * 0.50 THEN k.bad_pts WHEN funded <= lim * 0.70 THEN k.very_bad_pts
                ELSE k.unacceptable_pts END AS r9,
           CASE WHEN grade IN ('A', 'B', 'C', 'D', 'E') AND length(sub_grade) = 2 AND substr(sub_grade, 1, 1) = grade
                     AND substr(sub_grade, 2, 1) IN ('1', '2', '3', '4', '5')
                THEN CAST(
                    (CASE grade WHEN 'A' THEN k.excellent_pts WHEN 'B' THEN k.very_good_pts WHEN 'C' THEN k.good_pts
                                WHEN 'D' THEN k.bad_pts ELSE k.very_bad_pts END)
                    * (CASE WHEN k.subgrade_style = 'stepped' OR grade = 'A'
                            THEN 1.00 - 0.05 * (CAST(substr(sub_grade, 2, 1) AS INTEGER) - 1)
                            WHEN substr(sub_grade, 2, 1) = '1' THEN 1.00 ELSE 0.90 END) AS DECIMAL(10,2))
                WHEN grade IN ('F', 'G') THEN CAST(k.unacceptable_pts AS DECIMAL(10,2))
                WHEN k.subgrade_style = 'flat' THEN CAST(k.unacceptable_pts AS DECIMAL(10,2))
           END AS r10
    FROM combo x, cards k
),
parts AS (
    SELECT card, member_id, grade_a_above, grade_b_above, grade_c_above, grade_d_above, grade_e_above,
           CAST(CAST(payment_weight AS DECIMAL(6,4)) * (r1 + r2) AS DECIMAL(18,4)) AS payment_history_pts,
           CAST(CAST(default_weight AS DECIMAL(6,4)) * (r3 + r4 + r5 + r6) AS DECIMAL(18,4)) AS defaulters_history_pts,
           CAST(CAST(financial_weight AS DECIMAL(6,4)) * (r7 + r8 + r9 + r10) AS DECIMAL(18,4)) AS financial_health_pts
    FROM pts
),
s AS (SELECT *, CAST(payment_history_pts + defaulters_history_pts + financial_health_pts AS DECIMAL(18,4)) AS loan_score FROM parts)
SELECT card, member_id, payment_history_pts, defaulters_history_pts, financial_health_pts, loan_score,
       CASE WHEN loan_score > grade_a_above THEN 'A' WHEN loan_score > grade_b_above THEN 'B'
            WHEN loan_score > grade_c_above THEN 'C' WHEN loan_score > grade_d_above THEN 'D'
            WHEN loan_score > grade_e_above THEN 'E' WHEN loan_score IS NOT NULL THEN 'F' END AS loan_final_grade
FROM s
