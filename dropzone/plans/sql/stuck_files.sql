WITH l AS (SELECT max(poll_id) AS last FROM poll_log)
SELECT rel_path, min(poll_at) AS first_seen_at, count(DISTINCT poll_id) AS n_polls
FROM poll_log, l WHERE entry_type = 'file' GROUP BY rel_path, l.last
HAVING max(poll_id) = l.last AND min(poll_id) <= l.last - 96
