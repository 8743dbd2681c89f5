-- Loan-grain scores: one row per scorable loan, weighted and graded as the portfolio scores.
WITH pts AS {{rule_points_breakdown}},
parts AS (
    SELECT loan_id, member_id,
           CAST(0.20 * (last_payment_pts + total_payment_pts) AS DECIMAL(18,4)) AS payment_history_pts,
           CAST(0.45 * (delinq_pts + public_records_pts + bankruptcies_pts + enq_pts) AS DECIMAL(18,4)) AS defaulters_history_pts,
           CAST(0.35 * (loan_status_pts + home_pts + credit_limit_pts + grade_pts) AS DECIMAL(18,4)) AS financial_health_pts
    FROM pts
),
s AS (SELECT *, CAST(payment_history_pts + defaulters_history_pts + financial_health_pts AS DECIMAL(18,4)) AS loan_score FROM parts)
SELECT loan_id, member_id, payment_history_pts, defaulters_history_pts, financial_health_pts, loan_score,
       CASE WHEN loan_score > 2500 THEN 'A' WHEN loan_score > 2000 THEN 'B' WHEN loan_score > 1500 THEN 'C'
            WHEN loan_score > 1000 THEN 'D' WHEN loan_score > 750 THEN 'E' WHEN loan_score IS NOT NULL THEN 'F' END AS loan_final_grade
FROM s
