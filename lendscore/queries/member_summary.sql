-- Per borrower: distinct scores, average, min, max and the sorted distinct grades.
WITH s AS {{score_portfolio}}
SELECT member_id, count(DISTINCT loan_score) AS total_loan_scores, avg(loan_score)::DOUBLE AS avg_member_score,
       min(loan_score) AS min_member_score, max(loan_score) AS max_member_score,
       coalesce(list_sort(list_distinct(list(loan_final_grade) FILTER (WHERE loan_final_grade IS NOT NULL))), []) AS grades
FROM s GROUP BY member_id
