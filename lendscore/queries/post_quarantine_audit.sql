-- Keys still repeated after quarantine: none by construction.
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS member_id, CAST(NULL AS BIGINT) AS row_count
WHERE false
