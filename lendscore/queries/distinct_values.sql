-- Distinct values of the extract's categorical columns, NULL included.
SELECT DISTINCT 'emp_length' AS column_name, emp_length AS value FROM loan_extract
UNION SELECT DISTINCT 'home_ownership', home_ownership FROM loan_extract
UNION SELECT DISTINCT 'addr_state', addr_state FROM loan_extract
UNION SELECT DISTINCT 'term', term FROM loan_extract
UNION SELECT DISTINCT 'loan_status', loan_status FROM loan_extract
UNION SELECT DISTINCT 'purpose', purpose FROM loan_extract
