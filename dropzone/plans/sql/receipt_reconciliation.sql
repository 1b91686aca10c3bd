WITH r AS (SELECT *, CASE status WHEN 'already_moved' THEN 3 WHEN 'moved' THEN 2 WHEN 'failed' THEN 1 ELSE 0 END AS prio
           FROM move_receipts),
l AS (SELECT rel_path, arg_max_null(target_path, (recorded_at, prio, target_path, size_bytes, status, recorded_at)) AS target_path,
             arg_max_null(size_bytes, (recorded_at, prio, target_path, size_bytes, status, recorded_at)) AS size_bytes, arg_max_null(status, (recorded_at, prio, target_path, size_bytes, status, recorded_at)) AS status
      FROM r GROUP BY rel_path)
SELECT l.rel_path, l.target_path,
       CASE WHEN a.path IS NULL THEN 'missing' WHEN a.length <> l.size_bytes THEN 'size_mismatch' ELSE 'ok' END AS outcome,
       EXISTS (SELECT 1 FROM inbox_files i WHERE i.path = 'file:/srv/landing/inbox/' || l.rel_path) AS back_in_inbox
FROM l LEFT JOIN archive_files a ON a.path = l.target_path
WHERE l.status IN ('moved', 'already_moved')
