-- Borrower keys on more than one borrower row.
SELECT member_id, count(*) AS row_count
FROM borrowers
GROUP BY member_id
HAVING count(*) > 1
