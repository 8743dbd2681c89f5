-- Credit-history columns of every extract row, keyed by borrower only.
WITH k AS {{keyed_extract}}
SELECT member_id, delinq_2yrs, delinq_amnt, pub_rec, pub_rec_bankruptcies, inq_last_6mths, total_rec_late_fee,
       mths_since_last_delinq, mths_since_last_record
FROM k
