-- The scores of two runs in tenths of the earlier run, and each tenth's part of the stability index.
WITH b AS (SELECT loan_score AS s, row_number() OVER (ORDER BY loan_score) AS i, count(*) OVER () AS n FROM {{score_loans_per_loan}} WHERE loan_score IS NOT NULL),
a AS (SELECT loan_score AS s FROM {{scores_after_messages}} WHERE loan_score IS NOT NULL),
k AS (SELECT unnest(range(1, 11)) AS k),
ends AS (SELECT k, CASE WHEN k < 10 THEN (SELECT max(s) FROM b WHERE i = (k * n + 9) // 10) END AS up_to FROM k),
bands AS (SELECT k, up_to, lag(up_to) OVER (ORDER BY k) AS above FROM ends),
counts AS (
    SELECT k, up_to,
           (SELECT count(*) FROM b WHERE (above IS NULL OR s > above) AND (up_to IS NULL OR s <= up_to)) AS nb,
           (SELECT count(*) FROM a WHERE (above IS NULL OR s > above) AND (up_to IS NULL OR s <= up_to)) AS na
    FROM bands
),
shares AS (SELECT *, (nb + 0.5) / (sum(nb) OVER () + 5) AS pb, (na + 0.5) / (sum(na) OVER () + 5) AS pa FROM counts)
SELECT k::INT AS band, up_to, nb AS loans_before, na AS loans_after, (pa - pb) * ln(pa / pb) AS drift
FROM shares WHERE EXISTS (SELECT 1 FROM b)
