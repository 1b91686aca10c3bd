WITH f AS (SELECT substr(path, 25) AS rel_path, length FROM inbox_files)
SELECT rel_path, length,
       CASE WHEN regexp_matches(rel_path, '(^|/)\.') THEN 'hidden'
            WHEN regexp_matches(rel_path, '(^|/)_') THEN 'underscore'
            WHEN ends_with(rel_path, '._COPYING_') THEN 'copying'
            ELSE 'empty' END AS reason
FROM f
WHERE regexp_matches(rel_path, '(^|/)[._]') OR ends_with(rel_path, '._COPYING_') OR length = 0
