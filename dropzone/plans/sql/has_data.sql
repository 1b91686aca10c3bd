SELECT 'all' AS input_name, count(*) > 0 AS has_data FROM inbox_files
UNION ALL
SELECT 'visible', count(*) > 0 FROM inbox_files
WHERE length > 0 AND NOT regexp_matches(substr(path, 25), '(^|/)[._]') AND NOT ends_with(path, '._COPYING_')
UNION ALL
SELECT 'over_1gib', count(*) > 0 FROM inbox_files WHERE length > 1073741824
UNION ALL
SELECT 'empty', false
