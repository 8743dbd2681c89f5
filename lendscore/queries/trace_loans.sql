-- The stage where each loan of the extract drops out, or its number of score rows.
WITH cl AS {{clean_loans_values}},
r AS {{clean_repayments_values}},
c AS {{clean_customers_values}},
d AS {{clean_defaulters}},
bad AS {{quarantine_members}},
x AS (SELECT DISTINCT loan_id, member_id FROM {{split_loans}}),
f AS (
    SELECT x.loan_id, x.member_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM cl WHERE cl.loan_id = x.loan_id AND cl.member_id = x.member_id) THEN 'incomplete_loan'
                WHEN x.loan_id NOT IN (SELECT loan_id FROM r) THEN 'no_repayment'
                WHEN x.member_id NOT IN (SELECT member_id FROM c) THEN 'no_income'
                WHEN x.member_id IN (SELECT member_id FROM bad) THEN 'repeated_borrower'
                WHEN x.member_id NOT IN (SELECT member_id FROM d) THEN 'no_delinquency'
                ELSE 'scored' END AS fate
    FROM x
),
n AS (
    SELECT l.loan_id, l.member_id, count(*) AS n
    FROM cl l JOIN r ON r.loan_id = l.loan_id JOIN cl other ON other.member_id = l.member_id
    WHERE l.member_id IN (SELECT member_id FROM f WHERE fate = 'scored')
    GROUP BY l.loan_id, l.member_id
)
SELECT f.loan_id, f.member_id, f.fate, CASE WHEN f.fate = 'scored' THEN n.n ELSE 0 END AS score_rows
FROM f LEFT JOIN n ON n.loan_id = f.loan_id AND n.member_id = f.member_id
