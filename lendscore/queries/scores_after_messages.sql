-- Loan-grain scores once a year of status messages is merged in.
WITH lb AS (SELECT DISTINCT * FROM loan_book),
settled AS (SELECT * FROM lb WHERE loan_id IN (SELECT loan_id FROM lb GROUP BY loan_id HAVING count(*) = 1)),
told AS {{latest_loan_status}},
upserted AS {{repayment_upsert}},
loan_book AS (SELECT s.* REPLACE (coalesce(t.loan_status, s.loan_status) AS loan_status) FROM settled s LEFT JOIN told t ON t.loan_id = s.loan_id),
repayment_totals AS (SELECT * EXCLUDE (updated_at), TIMESTAMP '2020-01-01' AS ingest_date FROM upserted)
SELECT * FROM {{score_loans_per_loan}}
