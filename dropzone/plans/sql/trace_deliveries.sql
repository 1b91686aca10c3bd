WITH polls AS (
  SELECT rel_path, poll_id, min(poll_at) AS seen_at FROM poll_log WHERE entry_type = 'file' GROUP BY ALL
), numbered AS (
  SELECT *, poll_id - row_number() OVER (PARTITION BY rel_path ORDER BY poll_id) AS run FROM polls
), found AS (
  SELECT rel_path, min(poll_id) AS first_poll_id, max(poll_id) AS last_poll_id, arg_min(seen_at, poll_id) AS begun_at
  FROM numbered GROUP BY rel_path, run
), reports AS (
  SELECT rel_path, run_id, recorded_at AS moved_at FROM move_receipts WHERE status IN ('moved', 'already_moved')
  UNION ALL
  SELECT substr(value, 22), run_id, pushed_at FROM task_results WHERE task_id = 'move_data' AND starts_with(value, '/srv/landing/archive/')
), owned AS (
  SELECT r.rel_path, r.run_id, r.moved_at, arg_max(f.first_poll_id, (f.begun_at, f.first_poll_id)) AS first_poll_id
  FROM reports r JOIN found f ON f.rel_path = r.rel_path AND f.begun_at <= r.moved_at GROUP BY r.rel_path, r.run_id, r.moved_at
), moved AS (
  SELECT rel_path, first_poll_id, arg_min(run_id, (moved_at, run_id)) AS run_id FROM owned GROUP BY ALL
)
SELECT f.rel_path, f.first_poll_id, f.last_poll_id,
       CASE WHEN f.last_poll_id = (SELECT max(poll_id) FROM poll_log) THEN 'waiting' WHEN m.run_id IS NOT NULL THEN 'moved' ELSE 'lost' END AS outcome,
       CASE WHEN f.last_poll_id < (SELECT max(poll_id) FROM poll_log) THEN m.run_id END AS run_id,
       f.rel_path IN (SELECT substr(path, 27) FROM archive_files) AS in_archive
FROM found f LEFT JOIN moved m ON m.rel_path = f.rel_path AND m.first_poll_id = f.first_poll_id
