-- Rows per final grade (NULL as 'unscored') with the share of all rows, rounded half-to-even
-- to 2 places in exact integer arithmetic.
WITH s AS {{score_portfolio}},
g AS (
    SELECT coalesce(loan_final_grade, 'unscored') AS loan_final_grade, count(*) AS c, (SELECT count(*) FROM s) AS t
    FROM s GROUP BY 1
),
q AS (SELECT *, (10000 * c) // t AS q, (10000 * c) % t AS r FROM g)
SELECT loan_final_grade, c AS row_count,
       CAST((q + CASE WHEN 2 * r > t THEN 1 WHEN 2 * r = t THEN q % 2 ELSE 0 END) / 100.0 AS DECIMAL(5,2)) AS percent
FROM q
