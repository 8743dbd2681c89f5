-- Row counts of the eight published tables.
WITH c AS {{clean_customers_values}},
l AS {{clean_loans_values}},
r AS {{clean_repayments_values}},
d AS {{clean_defaulters}},
e AS {{record_details}},
bad AS {{quarantine_members}}
SELECT 'customers' AS table_name, (SELECT count(*) FROM c) AS row_count
UNION ALL SELECT 'loans', (SELECT count(*) FROM l)
UNION ALL SELECT 'loans_repayments', (SELECT count(*) FROM r)
UNION ALL SELECT 'loans_defaulters_delinq', (SELECT count(*) FROM d)
UNION ALL SELECT 'loans_defaulters_detail_records_enquire', (SELECT count(*) FROM e)
UNION ALL SELECT 'customers_new', (SELECT count(*) FROM c WHERE member_id NOT IN (SELECT member_id FROM bad))
UNION ALL SELECT 'loans_defaulters_delinq_new', (SELECT count(*) FROM d WHERE member_id NOT IN (SELECT member_id FROM bad))
UNION ALL SELECT 'loans_defaulters_detail_rec_enq_new', (SELECT count(*) FROM e WHERE member_id NOT IN (SELECT member_id FROM bad))
