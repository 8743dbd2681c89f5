-- Cleaned loan rows without the load time: eight columns required, term in years, purposes restricted.
WITH s AS {{split_loans}}
SELECT loan_id, member_id, loan_amount, funded_amount,
       CAST(trunc(TRY_CAST(trim(replace(loan_term_months, ' months', '')) AS INTEGER) / 12) AS INTEGER) AS loan_term_years,
       intrest_rate, monthly_installment, issue_date, loan_status,
       CASE WHEN loan_purpose IN ('debt_consolidation', 'credit_card', 'home_improvement', 'other', 'major_purchase',
                                  'medical', 'small_business', 'car', 'vacation', 'moving', 'house', 'wedding',
                                  'renewable_energy', 'educational') THEN loan_purpose ELSE 'other' END AS loan_purpose,
       loan_title
FROM s
WHERE loan_amount IS NOT NULL AND NOT isnan(loan_amount) AND funded_amount IS NOT NULL AND NOT isnan(funded_amount)
  AND loan_term_months IS NOT NULL AND intrest_rate IS NOT NULL AND NOT isnan(intrest_rate)
  AND monthly_installment IS NOT NULL AND NOT isnan(monthly_installment)
  AND issue_date IS NOT NULL AND loan_status IS NOT NULL AND loan_purpose IS NOT NULL
