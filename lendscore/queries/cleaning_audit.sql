-- Row counts before and after each cleaning rule.
WITH sc AS {{split_extract}},
sl AS {{split_loans}},
sr AS {{split_repayments}},
sd AS {{split_defaulters}},
cd AS (SELECT DISTINCT * FROM sc),
ck AS (SELECT * FROM cd WHERE annual_inc IS NOT NULL AND NOT isnan(annual_inc)),
cp AS (SELECT *, TRY_CAST(regexp_replace(emp_length, '[^0-9]', '', 'g') AS INTEGER) AS e FROM ck),
lk AS (
    SELECT * FROM sl
    WHERE loan_amount IS NOT NULL AND NOT isnan(loan_amount) AND funded_amount IS NOT NULL AND NOT isnan(funded_amount)
      AND loan_term_months IS NOT NULL AND intrest_rate IS NOT NULL AND NOT isnan(intrest_rate)
      AND monthly_installment IS NOT NULL AND NOT isnan(monthly_installment)
      AND issue_date IS NOT NULL AND loan_status IS NOT NULL AND loan_purpose IS NOT NULL
),
rk AS (
    SELECT *, CASE WHEN total_payment_received = 0 AND total_principal_received <> 0
                   THEN total_principal_received + total_intrest_received + total_late_fee_received
                   ELSE total_payment_received END AS fixed
    FROM sr
    WHERE total_principal_received IS NOT NULL AND NOT isnan(total_principal_received)
      AND total_intrest_received IS NOT NULL AND NOT isnan(total_intrest_received)
      AND total_late_fee_received IS NOT NULL AND NOT isnan(total_late_fee_received)
      AND total_payment_received IS NOT NULL AND NOT isnan(total_payment_received)
      AND last_payment_amount IS NOT NULL AND NOT isnan(last_payment_amount)
)
SELECT 'customers' AS table_name, 'rows_in' AS measure, (SELECT count(*) FROM sc) AS value
UNION ALL SELECT 'customers', 'duplicates_removed', (SELECT count(*) FROM sc) - (SELECT count(*) FROM cd)
UNION ALL SELECT 'customers', 'missing_income_dropped', (SELECT count(*) FROM cd) - (SELECT count(*) FROM ck)
UNION ALL SELECT 'customers', 'emp_length_imputed',
    CASE WHEN (SELECT count(e) FROM cp) > 0 THEN (SELECT count(*) FROM cp WHERE e IS NULL) ELSE 0 END
UNION ALL SELECT 'customers', 'state_replaced', (SELECT count(*) FROM cp WHERE length(addr_state) > 2)
UNION ALL SELECT 'customers', 'rows_out', (SELECT count(*) FROM cp)
UNION ALL SELECT 'loans', 'rows_in', (SELECT count(*) FROM sl)
UNION ALL SELECT 'loans', 'missing_dropped', (SELECT count(*) FROM sl) - (SELECT count(*) FROM lk)
UNION ALL SELECT 'loans', 'term_unreadable',
    (SELECT count(*) FROM lk WHERE TRY_CAST(trim(replace(loan_term_months, ' months', '')) AS INTEGER) IS NULL)
UNION ALL SELECT 'loans', 'purpose_replaced',
    (SELECT count(*) FROM lk WHERE loan_purpose NOT IN ('debt_consolidation', 'credit_card', 'home_improvement', 'other',
        'major_purchase', 'medical', 'small_business', 'car', 'vacation', 'moving', 'house', 'wedding',
        'renewable_energy', 'educational'))
UNION ALL SELECT 'loans', 'rows_out', (SELECT count(*) FROM lk)
UNION ALL SELECT 'repayments', 'rows_in', (SELECT count(*) FROM sr)
UNION ALL SELECT 'repayments', 'missing_dropped', (SELECT count(*) FROM sr) - (SELECT count(*) FROM rk)
UNION ALL SELECT 'repayments', 'totals_repaired', (SELECT count(*) FROM rk WHERE fixed IS DISTINCT FROM total_payment_received)
UNION ALL SELECT 'repayments', 'zero_totals_dropped', (SELECT count(*) FROM rk WHERE fixed = 0)
UNION ALL SELECT 'repayments', 'dates_blanked',
    (SELECT count(*) FROM rk WHERE fixed <> 0
        AND (TRY_CAST(last_payment_date AS DOUBLE) = 0 OR TRY_CAST(next_payment_date AS DOUBLE) = 0))
UNION ALL SELECT 'repayments', 'rows_out', (SELECT count(*) FROM rk WHERE fixed <> 0)
UNION ALL SELECT 'delinquencies', 'rows_in', (SELECT count(*) FROM sd)
UNION ALL SELECT 'delinquencies', 'rows_out', (SELECT count(*) FROM {{clean_defaulters}})
