-- Per final grade: rows and averages of the parts and the total, rounded half-to-even to 2 places
-- in exact integer arithmetic.
WITH s AS {{score_portfolio}},
g AS (
    SELECT coalesce(loan_final_grade, 'unscored') AS loan_final_grade, count(*) AS row_count,
           CAST(sum(payment_history_pts) * 10000 AS HUGEINT) AS n1, count(payment_history_pts) * 100 AS d1,
           CAST(sum(defaulters_history_pts) * 10000 AS HUGEINT) AS n2, count(defaulters_history_pts) * 100 AS d2,
           CAST(sum(financial_health_pts) * 10000 AS HUGEINT) AS n3, count(financial_health_pts) * 100 AS d3,
           CAST(sum(loan_score) * 10000 AS HUGEINT) AS n4, count(loan_score) * 100 AS d4
    FROM s GROUP BY 1
)
SELECT loan_final_grade, row_count,
       CASE WHEN d1 > 0 THEN CAST((n1 // d1 + CASE WHEN 2 * (n1 % d1) > d1 THEN 1 WHEN 2 * (n1 % d1) = d1 THEN (n1 // d1) % 2 ELSE 0 END) / 100.0 AS DECIMAL(18,2)) END AS avg_payment_history,
       CASE WHEN d2 > 0 THEN CAST((n2 // d2 + CASE WHEN 2 * (n2 % d2) > d2 THEN 1 WHEN 2 * (n2 % d2) = d2 THEN (n2 // d2) % 2 ELSE 0 END) / 100.0 AS DECIMAL(18,2)) END AS avg_defaulter_history,
       CASE WHEN d3 > 0 THEN CAST((n3 // d3 + CASE WHEN 2 * (n3 % d3) > d3 THEN 1 WHEN 2 * (n3 % d3) = d3 THEN (n3 // d3) % 2 ELSE 0 END) / 100.0 AS DECIMAL(18,2)) END AS avg_financial_health,
       CASE WHEN d4 > 0 THEN CAST((n4 // d4 + CASE WHEN 2 * (n4 % d4) > d4 THEN 1 WHEN 2 * (n4 % d4) = d4 THEN (n4 // d4) % 2 ELSE 0 END) / 100.0 AS DECIMAL(18,2)) END AS avg_total_score
FROM g
