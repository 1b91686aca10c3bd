WITH polls AS (SELECT poll_id, min(poll_at) AS at FROM poll_log GROUP BY poll_id),
conf AS (SELECT run_id, CASE WHEN json_valid(conf) AND json_type(conf) = 'OBJECT' THEN conf END AS j FROM intake_runs),
judged AS (
  SELECT r.run_id, r.started_at, r.ended_at, coalesce(CAST(c.j ->> '$.all_files' AS BOOLEAN), false) AS all_files
  FROM intake_runs r JOIN conf c USING (run_id)
  WHERE r.mode = 'batch' AND r.ended_at IS NOT NULL AND r.state <> 'skipped' AND (c.j ->> '$.limit') IS NULL),
b AS (SELECT j.run_id, p.poll_id AS before_poll_id FROM judged j ASOF JOIN polls p ON j.started_at >= p.at),
a AS (SELECT j.run_id, p.poll_id AS after_poll_id FROM judged j ASOF JOIN polls p ON j.ended_at <= p.at),
seen AS (SELECT poll_id, rel_path, max(size_bytes) AS size_bytes FROM poll_log WHERE entry_type = 'file' GROUP BY 1, 2),
stretches AS (SELECT *, poll_id - row_number() OVER (PARTITION BY rel_path ORDER BY poll_id) AS stretch FROM seen),
files AS (SELECT *, min(poll_id) OVER (PARTITION BY rel_path, stretch) AS since_poll_id FROM stretches)
SELECT f.rel_path, f.since_poll_id, max(f.size_bytes) AS size_bytes,
       arg_min(j.run_id, (j.started_at, j.run_id)) AS first_run_id, count(DISTINCT j.run_id) AS n_runs
FROM judged j JOIN b USING (run_id) JOIN a USING (run_id)
JOIN files f ON f.poll_id = b.before_poll_id
WHERE (j.all_files OR (coalesce(f.size_bytes, 0) > 0 AND NOT regexp_matches(f.rel_path, '(^|/)[._]') AND NOT ends_with(f.rel_path, '._COPYING_')))
  AND EXISTS (SELECT 1 FROM files g WHERE g.poll_id = a.after_poll_id AND g.rel_path = f.rel_path AND g.since_poll_id = f.since_poll_id)
  AND NOT EXISTS (SELECT 1 FROM move_receipts m WHERE m.run_id = j.run_id AND m.rel_path = f.rel_path)
GROUP BY 1, 2
