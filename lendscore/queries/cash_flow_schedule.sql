-- Principal and interest due per month, instalment by instalment.
WITH RECURSIVE d AS (SELECT DISTINCT * FROM loan_book),
l AS (
    SELECT funded_amount AS owed, intrest_rate / 1200 AS rate, monthly_installment AS pay, loan_term_years * 12 AS n,
           strptime('01-' || issue_date, '%d-%b-%Y')::DATE AS issued, row_number() OVER () AS i
    FROM d
    WHERE loan_id IN (SELECT loan_id FROM d GROUP BY loan_id HAVING count(*) = 1)
      AND funded_amount > 0 AND isfinite(funded_amount) AND monthly_installment > 0 AND isfinite(monthly_installment)
      AND intrest_rate >= 0 AND isfinite(intrest_rate) AND loan_term_years > 0
      AND regexp_full_match(issue_date, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
),
s AS (
    SELECT *, 1 AS k, CASE WHEN n = 1 THEN owed ELSE least(pay - owed * rate, owed) END AS principal FROM l
    UNION ALL
    SELECT owed - principal, rate, pay, n, issued, i, k + 1,
           CASE WHEN n = k + 1 THEN owed - principal
                ELSE least(pay - (owed - principal) * rate, owed - principal) END
    FROM s WHERE k < n
)
SELECT (issued + to_months(k::INT))::DATE AS due_month, count(*) AS loans,
       sum(principal) AS principal_due, sum(owed * rate) AS interest_due
FROM s GROUP BY 1
