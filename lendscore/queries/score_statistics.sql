-- Mean, minimum and maximum loan score.
WITH s AS {{score_portfolio}}
SELECT avg(loan_score)::DOUBLE AS mean_score, min(loan_score) AS min_score, max(loan_score) AS max_score FROM s
