-- Repayment rows whose total is more than half a cent off principal + interest + late fee.
SELECT *, total_principal_received + total_intrest_received + total_late_fee_received AS expected_total
FROM repayment_totals
WHERE total_principal_received IS NOT NULL AND total_intrest_received IS NOT NULL
  AND total_late_fee_received IS NOT NULL AND total_payment_received IS NOT NULL
  AND abs(total_payment_received - (total_principal_received + total_intrest_received + total_late_fee_received)) > 0.005
