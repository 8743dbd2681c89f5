-- Scored rows graded C.
WITH s AS {{score_portfolio}}
SELECT * FROM s WHERE loan_final_grade = 'C'
