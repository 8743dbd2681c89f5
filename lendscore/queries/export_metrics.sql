-- The headline rows of the evaluation report.
WITH r AS {{evaluation_report}}
SELECT * FROM r WHERE section IN ('summary', 'statistics', 'grades')
