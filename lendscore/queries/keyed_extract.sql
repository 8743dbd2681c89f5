-- The extract with its borrower key: SHA-256 of the non-NULL borrower attributes joined by '||'.
SELECT *,
       sha256(concat_ws('||', emp_title, emp_length, home_ownership, CAST(annual_inc AS VARCHAR), zip_code,
                        addr_state, grade, sub_grade, verification_status)) AS member_id
FROM loan_extract
