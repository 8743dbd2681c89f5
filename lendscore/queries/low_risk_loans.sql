-- Scored rows graded B or better.
WITH s AS {{score_portfolio}}
SELECT * FROM s WHERE loan_final_grade IN ('A', 'B')
