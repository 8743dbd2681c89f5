-- Borrower keys shared by differing attribute tuples (NULL equals NULL).
WITH k AS {{keyed_extract}},
v AS (
    SELECT member_id, emp_title, emp_length, home_ownership, annual_inc, zip_code, addr_state, grade, sub_grade,
           verification_status, count(*) AS n
    FROM k
    GROUP BY ALL
)
SELECT member_id, count(*) AS variants, sum(n) AS row_count FROM v GROUP BY member_id HAVING count(*) > 1
