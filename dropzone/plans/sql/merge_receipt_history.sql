WITH r AS (SELECT *, CASE status WHEN 'already_moved' THEN 3 WHEN 'moved' THEN 2 WHEN 'failed' THEN 1 ELSE 0 END AS prio
           FROM move_receipts)
SELECT run_id, rel_path, arg_max_null(status, (recorded_at, prio, status, error, size_bytes, target_path)) AS status, arg_max_null(error, (recorded_at, prio, status, error, size_bytes, target_path)) AS error,
       arg_max_null(size_bytes, (recorded_at, prio, status, error, size_bytes, target_path)) AS size_bytes, arg_max_null(target_path, (recorded_at, prio, status, error, size_bytes, target_path)) AS target_path,
       max(recorded_at) AS recorded_at
FROM r GROUP BY run_id, rel_path
