WITH r AS (SELECT run_id, CAST(timezone('UTC', started_at) AS DATE) AS day,
                  date_diff('microsecond', started_at, ended_at) / 1e6 AS busy
           FROM intake_runs WHERE mode = 'batch' AND ended_at IS NOT NULL),
m AS (SELECT run_id, rel_path, max(size_bytes) AS size FROM move_receipts WHERE status = 'moved' GROUP BY 1, 2),
d AS (SELECT day, count(*) AS n_runs, sum(busy) AS busy_s FROM r GROUP BY day),
f AS (SELECT r.day, count(*) AS files_moved, sum(m.size) AS bytes_moved FROM r JOIN m USING (run_id) GROUP BY r.day)
SELECT d.day, d.n_runs, d.busy_s, coalesce(f.files_moved, 0) AS files_moved, CAST(coalesce(f.bytes_moved, 0) AS BIGINT) AS bytes_moved,
       CASE WHEN d.busy_s <> 0 THEN coalesce(f.files_moved, 0) / d.busy_s END AS files_per_s,
       CASE WHEN d.busy_s <> 0 THEN coalesce(f.bytes_moved, 0) / 1000000 / d.busy_s END AS mb_per_s
FROM d LEFT JOIN f USING (day)
