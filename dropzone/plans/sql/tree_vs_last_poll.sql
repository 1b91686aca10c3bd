WITH l AS (SELECT max(poll_id) AS last FROM poll_log),
t AS (SELECT substr(path, 25) AS rel_path, length FROM inbox_files),
p AS (SELECT rel_path, size_bytes FROM poll_log, l WHERE poll_id = l.last AND entry_type = 'file'),
k AS (SELECT rel_path FROM t UNION SELECT rel_path FROM p)
SELECT k.rel_path,
       EXISTS (SELECT 1 FROM t WHERE t.rel_path = k.rel_path) AS in_tree,
       EXISTS (SELECT 1 FROM p WHERE p.rel_path = k.rel_path) AS in_last_poll,
       CASE WHEN EXISTS (SELECT 1 FROM t WHERE t.rel_path = k.rel_path) AND EXISTS (SELECT 1 FROM p WHERE p.rel_path = k.rel_path)
            THEN EXISTS (SELECT 1 FROM p JOIN t ON p.rel_path = t.rel_path AND p.size_bytes = t.length WHERE p.rel_path = k.rel_path)
       END AS size_matches
FROM k
