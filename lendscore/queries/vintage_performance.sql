-- Per issue-year cohort of the loan book: loans, funded amount, average rate, charged-off or
-- defaulted loans and their share of loans with a known status (half-even, 2 places).
WITH y AS (
    SELECT *, CASE WHEN regexp_full_match(issue_date, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
                   THEN CAST(substr(issue_date, 5, 4) AS INTEGER) END AS issue_year,
           coalesce(lower(loan_status) LIKE '%charged off%' OR lower(loan_status) LIKE '%default%', false) AS bad
    FROM loan_book
),
g AS (
    SELECT issue_year, count(*) AS loans, sum(funded_amount) AS funded_amount, avg(intrest_rate) AS avg_interest_rate,
           count(*) FILTER (WHERE bad) AS bad_loans, count(loan_status) AS known
    FROM y GROUP BY issue_year
),
q AS (SELECT *, CASE WHEN known > 0 THEN (10000 * bad_loans) // known END AS q,
                CASE WHEN known > 0 THEN (10000 * bad_loans) % known END AS r FROM g)
SELECT issue_year, loans, funded_amount, avg_interest_rate, bad_loans,
       CASE WHEN known > 0 THEN CAST((q + CASE WHEN 2 * r > known THEN 1 WHEN 2 * r = known THEN q % 2 ELSE 0 END) / 100.0 AS DECIMAL(5,2)) END AS bad_share
FROM q
