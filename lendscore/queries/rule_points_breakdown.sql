-- The ten rule points of every loan scored at loan grain (default card).
WITH x AS {{loan_grain_inputs}},
sg AS {{subgrade_pairs}},
d AS (
    SELECT x.*,
           CAST(last_payment_amount AS DECIMAL(18,2)) AS p, CAST(monthly_installment AS DECIMAL(18,2)) AS i,
           CAST(total_payment_received AS DECIMAL(18,2)) AS t, CAST(funded_amount AS DECIMAL(18,2)) AS f,
           CAST(total_high_credit_limit AS DECIMAL(18,2)) AS lim
    FROM x
)
SELECT d.loan_id, d.member_id,
       CASE WHEN p IS NULL OR i IS NULL THEN 0 WHEN p < i THEN 100 WHEN p = i THEN 500
            WHEN p <= i * 1.5 THEN 650 ELSE 800 END AS last_payment_pts,
       CASE WHEN t >= f * 0.5 THEN 650 WHEN t < f * 0.5 AND t > 0 THEN 500 WHEN t IS NULL OR t = 0 THEN 0 END AS total_payment_pts,
       CASE WHEN delinq_2yrs IS NULL OR delinq_2yrs > 5 THEN 750 WHEN delinq_2yrs = 0 THEN 800
            WHEN delinq_2yrs IN (1, 2) THEN 250 WHEN delinq_2yrs IN (3, 4, 5) THEN 100 END AS delinq_pts,
       CASE WHEN pub_rec IS NULL OR pub_rec > 5 THEN 100 WHEN pub_rec = 0 THEN 800
            WHEN pub_rec IN (1, 2) THEN 250 WHEN pub_rec IN (3, 4, 5) THEN 100 END AS public_records_pts,
       CASE WHEN pub_rec_bankruptcies IS NULL OR pub_rec_bankruptcies > 5 THEN 100 WHEN pub_rec_bankruptcies = 0 THEN 800
            WHEN pub_rec_bankruptcies IN (1, 2) THEN 250 WHEN pub_rec_bankruptcies IN (3, 4, 5) THEN 100 END AS bankruptcies_pts,
       CASE WHEN inq_last_6mths IS NULL OR inq_last_6mths > 5 THEN 0 WHEN inq_last_6mths = 0 THEN 800
            WHEN inq_last_6mths IN (1, 2) THEN 250 WHEN inq_last_6mths IN (3, 4, 5) THEN 100 END AS enq_pts,
       CASE WHEN lower(loan_status) LIKE '%fully paid%' THEN 800 WHEN lower(loan_status) LIKE '%current%' THEN 500
            WHEN lower(loan_status) LIKE '%in grace period%' THEN 250
            WHEN lower(loan_status) LIKE '%late (16-30 days)%' OR lower(loan_status) LIKE '%late (31-120 days)%' THEN 100
            ELSE 0 END AS loan_status_pts,
       CASE WHEN home_ownership IS NULL THEN 100 WHEN lower(home_ownership) LIKE '%own%' THEN 800
            WHEN lower(home_ownership) LIKE '%rent%' THEN 500 WHEN lower(home_ownership) LIKE '%mortgage%' THEN 250
            WHEN lower(home_ownership) LIKE '%any%' THEN 100 END AS home_pts,
       CASE WHEN f IS NULL OR lim IS NULL THEN 0 WHEN f <= lim * 0.10 THEN 800 WHEN f <= lim * 0.20 THEN 650
            WHEN f <= lim * 0.30 THEN 500 WHEN f <= lim * 0.50 THEN 250 WHEN f <= lim * 0.70 THEN 100 ELSE 0 END AS credit_limit_pts,
       CAST(coalesce(s.flat_pts, 0) AS DECIMAL(10,2)) AS grade_pts
FROM d LEFT JOIN sg s ON s.g = d.grade AND s.sg = d.sub_grade
