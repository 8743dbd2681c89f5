-- Payment rows x record-detail rows x delinquency rows of the same (non-repeated) borrower.
WITH bad AS (SELECT member_id FROM borrowers GROUP BY member_id HAVING count(*) > 1),
dq AS (SELECT * FROM delinquency_records WHERE member_id NOT IN (SELECT member_id FROM bad)),
dt AS (SELECT * FROM public_record_details WHERE member_id NOT IN (SELECT member_id FROM bad)),
ph AS {{payment_history}}
SELECT ph.member_id, ph.last_payment_pts, ph.total_payment_pts,
       CASE WHEN dq.delinq_2yrs IS NULL OR dq.delinq_2yrs > 5 THEN 750
            WHEN dq.delinq_2yrs = 0 THEN 800
            WHEN dq.delinq_2yrs IN (1, 2) THEN 250
            WHEN dq.delinq_2yrs IN (3, 4, 5) THEN 100 END AS delinq_pts,
       CASE WHEN dt.pub_rec IS NULL OR dt.pub_rec > 5 THEN 100
            WHEN dt.pub_rec = 0 THEN 800
            WHEN dt.pub_rec IN (1, 2) THEN 250
            WHEN dt.pub_rec IN (3, 4, 5) THEN 100 END AS public_records_pts,
       CASE WHEN dt.pub_rec_bankruptcies IS NULL OR dt.pub_rec_bankruptcies > 5 THEN 100
            WHEN dt.pub_rec_bankruptcies = 0 THEN 800
            WHEN dt.pub_rec_bankruptcies IN (1, 2) THEN 250
            WHEN dt.pub_rec_bankruptcies IN (3, 4, 5) THEN 100 END AS bankruptcies_pts,
       CASE WHEN dt.inq_last_6mths IS NULL OR dt.inq_last_6mths > 5 THEN 0
            WHEN dt.inq_last_6mths = 0 THEN 800
            WHEN dt.inq_last_6mths IN (1, 2) THEN 250
            WHEN dt.inq_last_6mths IN (3, 4, 5) THEN 100 END AS enq_pts
FROM dt JOIN dq ON dq.member_id = dt.member_id JOIN ph ON ph.member_id = dt.member_id
