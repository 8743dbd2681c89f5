-- Borrowers each table contributes to the quarantine and the rows it keeps.
WITH c AS {{clean_customers_values}},
d AS {{clean_defaulters}},
e AS {{record_details}},
bad AS {{quarantine_members}}
SELECT 'customers' AS table_name,
       (SELECT count(*) FROM (SELECT member_id FROM c GROUP BY member_id HAVING count(*) > 1)) AS duplicate_members,
       (SELECT count(*) FROM c) AS rows_before,
       (SELECT count(*) FROM c WHERE member_id NOT IN (SELECT member_id FROM bad)) AS rows_after
UNION ALL SELECT 'delinquencies',
       (SELECT count(*) FROM (SELECT member_id FROM d GROUP BY member_id HAVING count(*) > 1)),
       (SELECT count(*) FROM d), (SELECT count(*) FROM d WHERE member_id NOT IN (SELECT member_id FROM bad))
UNION ALL SELECT 'record_details',
       (SELECT count(*) FROM (SELECT member_id FROM e GROUP BY member_id HAVING count(*) > 1)),
       (SELECT count(*) FROM e), (SELECT count(*) FROM e WHERE member_id NOT IN (SELECT member_id FROM bad))
UNION ALL SELECT 'all', (SELECT count(*) FROM bad), NULL, NULL
