-- Cleaning-rule violations in the split extract, one row per check.
WITH c AS (
    SELECT 'overlong_state' AS check_name, count(*) FILTER (WHERE length(addr_state) > 2) AS violations FROM loan_extract
    UNION ALL SELECT 'zero_total', count(*) FILTER (WHERE total_pymnt = 0) FROM loan_extract
    UNION ALL SELECT 'zero_total_with_principal', count(*) FILTER (WHERE total_pymnt = 0 AND total_rec_prncp <> 0) FROM loan_extract
    UNION ALL SELECT 'total_mismatch', count(*) FILTER (
        WHERE total_pymnt IS NOT NULL AND total_rec_prncp IS NOT NULL AND total_rec_int IS NOT NULL
          AND total_rec_late_fee IS NOT NULL
          AND abs(total_pymnt - (total_rec_prncp + total_rec_int + total_rec_late_fee)) > 0.005) FROM loan_extract
    UNION ALL SELECT 'zero_last_payment_date', count(*) FILTER (WHERE TRY_CAST(last_pymnt_d AS DOUBLE) = 0) FROM loan_extract
    UNION ALL SELECT 'zero_next_payment_date', count(*) FILTER (WHERE TRY_CAST(next_pymnt_d AS DOUBLE) = 0) FROM loan_extract
    UNION ALL SELECT 'null_last_payment_date', count(*) FILTER (WHERE last_pymnt_d IS NULL) FROM loan_extract
    UNION ALL SELECT 'null_next_payment_date', count(*) FILTER (WHERE next_pymnt_d IS NULL) FROM loan_extract
)
SELECT * FROM c
