-- Public-record counts with NULL replaced by 0.
SELECT member_id, coalesce(pub_rec, 0) AS pub_rec, coalesce(pub_rec_bankruptcies, 0) AS pub_rec_bankruptcies,
       coalesce(inq_last_6mths, 0) AS inq_last_6mths
FROM public_record_details
