-- Scored rows graded D or worse.
WITH s AS {{score_portfolio}}
SELECT * FROM s WHERE loan_final_grade IN ('D', 'E', 'F')
