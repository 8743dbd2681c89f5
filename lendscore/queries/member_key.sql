-- id and borrower key of every extract row.
WITH k AS {{keyed_extract}}
SELECT id, member_id FROM k
