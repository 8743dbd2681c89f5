-- Split borrower rows whose key starts with the withheld-borrower prefix.
WITH s AS {{split_extract}}
SELECT * FROM s WHERE starts_with(member_id, 'e3b0c44298fc1c149')
