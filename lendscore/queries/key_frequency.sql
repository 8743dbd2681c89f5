-- Borrower keys on more than one extract row.
WITH k AS {{keyed_extract}}
SELECT member_id, count(*) AS row_count FROM k GROUP BY member_id HAVING count(*) > 1
