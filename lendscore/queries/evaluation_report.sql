-- The evaluation report as (section, grp, metric, value).
WITH gd AS {{grade_distribution}},
st AS {{score_statistics}},
rb AS {{risk_bands}},
cg AS {{criteria_by_grade}}
SELECT 'summary' AS section, 'all' AS grp, 'rows' AS metric, CAST(sum(row_count) AS DOUBLE) AS value FROM gd
UNION ALL SELECT 'grades', loan_final_grade, 'count', row_count::DOUBLE FROM gd
UNION ALL SELECT 'grades', loan_final_grade, 'percent', percent::DOUBLE FROM gd
UNION ALL SELECT 'statistics', 'all', 'mean_score', mean_score FROM st
UNION ALL SELECT 'statistics', 'all', 'min_score', min_score::DOUBLE FROM st
UNION ALL SELECT 'statistics', 'all', 'max_score', max_score::DOUBLE FROM st
UNION ALL SELECT 'risk', risk_band, 'count', row_count::DOUBLE FROM rb
UNION ALL SELECT 'risk', risk_band, 'percent', percent::DOUBLE FROM rb
UNION ALL SELECT 'criteria', loan_final_grade, 'row_count', row_count::DOUBLE FROM cg
UNION ALL SELECT 'criteria', loan_final_grade, 'avg_payment_history', avg_payment_history::DOUBLE FROM cg
UNION ALL SELECT 'criteria', loan_final_grade, 'avg_defaulter_history', avg_defaulter_history::DOUBLE FROM cg
UNION ALL SELECT 'criteria', loan_final_grade, 'avg_financial_health', avg_financial_health::DOUBLE FROM cg
UNION ALL SELECT 'criteria', loan_final_grade, 'avg_total_score', avg_total_score::DOUBLE FROM cg
