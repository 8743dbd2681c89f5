-- Per rule, the share of (repaid, lost) pairs in which the repaid loan has more points, ties counting half.
WITH p AS (
    SELECT b.*, lower(l.loan_status) AS s
    FROM {{rule_points_breakdown}} b JOIN (SELECT DISTINCT loan_id, loan_status FROM loan_book) l USING (loan_id)
),
o AS (
    SELECT *, s LIKE '%charged off%' OR s LIKE '%default%' AS lost FROM p
    WHERE s LIKE '%charged off%' OR s LIKE '%default%' OR s LIKE '%fully paid%'
),
u AS (
    SELECT rule, pts, lost FROM (
        SELECT lost, unnest([
            {'rule': 'last_payment_pts', 'pts': last_payment_pts::DOUBLE},
            {'rule': 'total_payment_pts', 'pts': total_payment_pts::DOUBLE},
            {'rule': 'delinq_pts', 'pts': delinq_pts::DOUBLE},
            {'rule': 'public_records_pts', 'pts': public_records_pts::DOUBLE},
            {'rule': 'bankruptcies_pts', 'pts': bankruptcies_pts::DOUBLE},
            {'rule': 'enq_pts', 'pts': enq_pts::DOUBLE},
            {'rule': 'home_pts', 'pts': home_pts::DOUBLE},
            {'rule': 'credit_limit_pts', 'pts': credit_limit_pts::DOUBLE},
            {'rule': 'grade_pts', 'pts': grade_pts::DOUBLE}
        ], recursive := true) FROM o
    ) WHERE pts IS NOT NULL
),
c AS (SELECT rule, pts, count(*) FILTER (NOT lost) AS r, count(*) FILTER (lost) AS l FROM u GROUP BY rule, pts),
w AS (
    SELECT a.rule, sum(a.r * b.l * CASE WHEN a.pts > b.pts THEN 1.0 WHEN a.pts = b.pts THEN 0.5 ELSE 0.0 END) AS won
    FROM c a JOIN c b ON a.rule = b.rule GROUP BY a.rule
),
n AS (SELECT rule, sum(r)::BIGINT AS r, sum(l)::BIGINT AS l FROM c GROUP BY rule),
names AS (
    SELECT unnest(['last_payment_pts', 'total_payment_pts', 'delinq_pts', 'public_records_pts', 'bankruptcies_pts',
                   'enq_pts', 'home_pts', 'credit_limit_pts', 'grade_pts']) AS rule
)
SELECT names.rule, coalesce(n.r, 0) AS repaid_loans, coalesce(n.l, 0) AS lost_loans,
       CASE WHEN n.r * n.l > 0 THEN w.won / (n.r * n.l)::DOUBLE END AS auc
FROM names LEFT JOIN n ON n.rule = names.rule LEFT JOIN w ON w.rule = names.rule
