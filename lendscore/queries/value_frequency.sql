-- Rows per value of the extract's categorical columns.
SELECT 'emp_length' AS column_name, emp_length AS value, count(*) AS row_count FROM loan_extract GROUP BY 2
UNION ALL SELECT 'home_ownership', home_ownership, count(*) FROM loan_extract GROUP BY 2
UNION ALL SELECT 'addr_state', addr_state, count(*) FROM loan_extract GROUP BY 2
UNION ALL SELECT 'term', term, count(*) FROM loan_extract GROUP BY 2
UNION ALL SELECT 'loan_status', loan_status, count(*) FROM loan_extract GROUP BY 2
UNION ALL SELECT 'purpose', purpose, count(*) FROM loan_extract GROUP BY 2
