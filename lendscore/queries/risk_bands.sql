-- Count and share of low, medium, high and unscored rows; always four rows.  Shares are
-- rounded half-to-even to 2 places in exact integer arithmetic.
WITH s AS {{score_portfolio}},
bands AS (SELECT * FROM (VALUES ('low'), ('medium'), ('high'), ('unscored')) t(risk_band)),
tagged AS (
    SELECT CASE WHEN loan_final_grade IN ('A', 'B') THEN 'low' WHEN loan_final_grade = 'C' THEN 'medium'
                WHEN loan_final_grade IN ('D', 'E', 'F') THEN 'high' ELSE 'unscored' END AS risk_band
    FROM s
),
c AS (
    SELECT b.risk_band, count(t.risk_band) AS c, (SELECT count(*) FROM s) AS t
    FROM bands b LEFT JOIN tagged t ON t.risk_band = b.risk_band GROUP BY b.risk_band
),
q AS (SELECT *, CASE WHEN t > 0 THEN (10000 * c) // t END AS q, CASE WHEN t > 0 THEN (10000 * c) % t END AS r FROM c)
SELECT risk_band, c AS row_count,
       CASE WHEN t > 0 THEN CAST((q + CASE WHEN 2 * r > t THEN 1 WHEN 2 * r = t THEN q % 2 ELSE 0 END) / 100.0 AS DECIMAL(5,2)) END AS percent
FROM q
