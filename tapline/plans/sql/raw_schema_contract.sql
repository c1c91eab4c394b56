SELECT 'unexpected_column' AS rule, 'loadedAt' AS column_name, CAST(NULL AS VARCHAR) AS expected_type, 'timestamp_ntz' AS actual_type
FROM (SELECT 1) WHERE EXISTS (SELECT * FROM (DESCRIBE taps) WHERE column_name = 'loadedAt')
