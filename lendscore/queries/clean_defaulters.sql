-- Credit-history rows with a delinquency signal, counts truncated.
WITH d AS {{split_defaulters}},
x AS (
    SELECT *, coalesce(CASE WHEN isnan(delinq_2yrs) THEN NULL ELSE CAST(trunc(delinq_2yrs) AS INTEGER) END, 0) AS dq
    FROM d
)
SELECT member_id, dq AS delinq_2yrs, delinq_amnt,
       CASE WHEN isnan(mths_since_last_delinq) THEN NULL ELSE CAST(trunc(mths_since_last_delinq) AS INTEGER) END AS mths_since_last_delinq
FROM x WHERE dq > 0 OR mths_since_last_delinq > 0
