-- Weight sums and cut-off order of each scoring card.
SELECT card, CAST(payment_weight + default_weight + financial_weight AS DECIMAL(8,4)) AS weight_sum,
       coalesce(payment_weight + default_weight + financial_weight BETWEEN 0.99 AND 1.01, false) AS weights_ok,
       coalesce(grade_a_above >= grade_b_above AND grade_b_above >= grade_c_above
                AND grade_c_above >= grade_d_above AND grade_d_above >= grade_e_above, false) AS cutoffs_ok,
       coalesce(payment_weight + default_weight + financial_weight BETWEEN 0.99 AND 1.01, false)
       AND coalesce(grade_a_above >= grade_b_above AND grade_b_above >= grade_c_above
                    AND grade_c_above >= grade_d_above AND grade_d_above >= grade_e_above, false) AS valid
FROM scorecards
