-- Borrower columns of every extract row, with the constant country.
WITH k AS {{keyed_extract}}
SELECT member_id, emp_title, emp_length, home_ownership, annual_inc, addr_state, zip_code, 'USA' AS country,
       grade, sub_grade, verification_status, tot_hi_cred_lim, application_type, annual_inc_joint,
       verification_status_joint
FROM k
