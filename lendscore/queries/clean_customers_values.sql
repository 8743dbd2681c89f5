-- Cleaned borrower rows without the load time: renamed, de-duplicated, income required,
-- employment length parsed and imputed with the floor of the mean, long states as 'NA'.
WITH s AS {{split_extract}},
r AS (
    SELECT member_id, emp_title, emp_length, home_ownership, annual_inc AS annual_income, addr_state AS address_state,
           zip_code AS address_zipcode, country AS address_country, grade, sub_grade, verification_status,
           tot_hi_cred_lim AS total_high_credit_limit, application_type, annual_inc_joint AS join_annual_income,
           verification_status_joint
    FROM s
),
d AS (SELECT DISTINCT * FROM r),
k AS (SELECT * FROM d WHERE annual_income IS NOT NULL AND NOT isnan(annual_income)),
p AS (SELECT * REPLACE (TRY_CAST(regexp_replace(emp_length, '[^0-9]', '', 'g') AS INTEGER) AS emp_length) FROM k),
m AS (SELECT CAST(floor(avg(emp_length)) AS INTEGER) AS v FROM p)
SELECT member_id, emp_title, coalesce(emp_length, (SELECT v FROM m)) AS emp_length, home_ownership, annual_income,
       CASE WHEN length(address_state) > 2 THEN 'NA' ELSE address_state END AS address_state,
       address_zipcode, address_country, grade, sub_grade, verification_status, total_high_credit_limit,
       application_type, join_annual_income, verification_status_joint
FROM p
