-- Count, mean, sample standard deviation, min and max of the loan book's numeric columns.
SELECT 'loan_amount' AS column_name, count(loan_amount) AS value_count, avg(loan_amount) AS mean,
       stddev_samp(loan_amount) AS stddev, min(loan_amount) AS min, max(loan_amount) AS max FROM loan_book
UNION ALL SELECT 'funded_amount', count(funded_amount), avg(funded_amount), stddev_samp(funded_amount),
       min(funded_amount), max(funded_amount) FROM loan_book
UNION ALL SELECT 'loan_term_years', count(loan_term_years), avg(loan_term_years), stddev_samp(loan_term_years),
       min(loan_term_years)::DOUBLE, max(loan_term_years)::DOUBLE FROM loan_book
UNION ALL SELECT 'intrest_rate', count(intrest_rate), avg(intrest_rate), stddev_samp(intrest_rate),
       min(intrest_rate), max(intrest_rate) FROM loan_book
UNION ALL SELECT 'monthly_installment', count(monthly_installment), avg(monthly_installment),
       stddev_samp(monthly_installment), min(monthly_installment), max(monthly_installment) FROM loan_book
