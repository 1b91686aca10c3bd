WITH polls AS (
  SELECT rel_path, poll_id, min(poll_at) AS seen_at FROM poll_log WHERE entry_type = 'file' GROUP BY ALL
), numbered AS (
  SELECT *, poll_id - row_number() OVER (PARTITION BY rel_path ORDER BY poll_id) AS run FROM polls
), stays AS (
  SELECT rel_path, arg_min(seen_at, poll_id) AS begun_at FROM numbered GROUP BY rel_path, run
), moves AS (
  SELECT run_id, rel_path, min(recorded_at) AS moved_at FROM move_receipts WHERE status = 'moved' GROUP BY ALL
), waits AS (
  SELECT CASE WHEN contains(rel_path, '/') THEN split_part(rel_path, '/', 1) ELSE '' END AS folder,
         (epoch_us(moved_at) - (SELECT max(epoch_us(begun_at)) FROM stays s WHERE s.rel_path = m.rel_path AND s.begun_at <= m.moved_at)) / 1e6 AS w
  FROM moves m
)
SELECT folder, count(*) AS n_moves, count(*) - count(w) AS n_unseen,
       quantile_disc(w, 0.5) AS p50_s, quantile_disc(w, 0.95) AS p95_s, max(w) AS max_s
FROM waits GROUP BY folder
