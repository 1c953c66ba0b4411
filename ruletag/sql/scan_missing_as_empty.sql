-- The archived model's source no longer exists: no rows.
SELECT CAST(NULL AS BIGINT) AS id, CAST(NULL AS VARCHAR) AS birthday WHERE false
