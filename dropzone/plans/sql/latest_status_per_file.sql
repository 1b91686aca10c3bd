WITH r AS (SELECT *, CASE status WHEN 'already_moved' THEN 3 WHEN 'moved' THEN 2 WHEN 'failed' THEN 1 ELSE 0 END AS prio
           FROM move_receipts)
SELECT rel_path, arg_max_null(run_id, (recorded_at, prio, run_id)) AS run_id, arg_max_null(status, (recorded_at, prio, run_id)) AS status,
       max(recorded_at) AS recorded_at, count(DISTINCT run_id) AS n_runs
FROM r GROUP BY rel_path
