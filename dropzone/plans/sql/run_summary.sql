WITH p AS (SELECT run_id, rel_path, status, max(size_bytes) AS size FROM move_receipts GROUP BY 1, 2, 3),
c AS (SELECT run_id, count(*) FILTER (WHERE status = 'moved') AS n_moved,
             count(*) FILTER (WHERE status = 'already_moved') AS n_already_moved,
             count(*) FILTER (WHERE status = 'failed') AS n_failed,
             coalesce(sum(size) FILTER (WHERE status = 'moved'), 0) AS bytes_moved
      FROM p GROUP BY run_id)
SELECT r.run_id, r.state, r.started_at, date_diff('microsecond', r.started_at, r.ended_at) / 1e6 AS duration_s,
       coalesce(c.n_moved, 0) AS n_moved, coalesce(c.n_already_moved, 0) AS n_already_moved,
       coalesce(c.n_failed, 0) AS n_failed, CAST(coalesce(c.bytes_moved, 0) AS BIGINT) AS bytes_moved
FROM intake_runs r LEFT JOIN c USING (run_id) WHERE r.mode = 'batch'
