-- Borrowers repeated within the cleaned customers, delinquencies or record details.
WITH c AS {{clean_customers_values}},
d AS {{clean_defaulters}},
e AS {{record_details}}
SELECT member_id FROM c GROUP BY member_id HAVING count(*) > 1
UNION
SELECT member_id FROM d GROUP BY member_id HAVING count(*) > 1
UNION
SELECT member_id FROM e GROUP BY member_id HAVING count(*) > 1
