-- Default-history rows x every loan of the borrower x the borrower row, with the last four points.
WITH bad AS (SELECT member_id FROM borrowers GROUP BY member_id HAVING count(*) > 1),
c AS (SELECT * FROM borrowers WHERE member_id NOT IN (SELECT member_id FROM bad)),
l AS (SELECT * FROM loan_book WHERE member_id NOT IN (SELECT member_id FROM bad)),
sg AS {{subgrade_pairs}},
dh AS {{default_history}}
SELECT dh.*,
       CASE WHEN lower(l.loan_status) LIKE '%fully paid%' THEN 800
            WHEN lower(l.loan_status) LIKE '%current%' THEN 500
            WHEN lower(l.loan_status) LIKE '%in grace period%' THEN 250
            WHEN lower(l.loan_status) LIKE '%late (16-30 days)%' OR lower(l.loan_status) LIKE '%late (31-120 days)%' THEN 100
            ELSE 0 END AS loan_status_pts,
       CASE WHEN c.home_ownership IS NULL THEN 100
            WHEN lower(c.home_ownership) LIKE '%own%' THEN 800
            WHEN lower(c.home_ownership) LIKE '%rent%' THEN 500
            WHEN lower(c.home_ownership) LIKE '%mortgage%' THEN 250
            WHEN lower(c.home_ownership) LIKE '%any%' THEN 100 END AS home_pts,
       CASE WHEN l.funded_amount IS NULL OR c.total_high_credit_limit IS NULL THEN 0
            WHEN CAST(l.funded_amount AS DECIMAL(18,2)) <= CAST(c.total_high_credit_limit AS DECIMAL(18,2)) * 0.10 THEN 800
            WHEN CAST(l.funded_amount AS DECIMAL(18,2)) <= CAST(c.total_high_credit_limit AS DECIMAL(18,2)) * 0.20 THEN 650
            WHEN CAST(l.funded_amount AS DECIMAL(18,2)) <= CAST(c.total_high_credit_limit AS DECIMAL(18,2)) * 0.30 THEN 500
            WHEN CAST(l.funded_amount AS DECIMAL(18,2)) <= CAST(c.total_high_credit_limit AS DECIMAL(18,2)) * 0.50 THEN 250
            WHEN CAST(l.funded_amount AS DECIMAL(18,2)) <= CAST(c.total_high_credit_limit AS DECIMAL(18,2)) * 0.70 THEN 100
            ELSE 0 END AS credit_limit_pts,
       CAST(coalesce(s.flat_pts, 0) AS DECIMAL(10,2)) AS grade_pts
FROM dh
JOIN l ON l.member_id = dh.member_id
JOIN c ON c.member_id = dh.member_id
LEFT JOIN sg s ON s.g = c.grade AND s.sg = c.sub_grade
