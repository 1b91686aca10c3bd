SELECT rel_path, min(poll_id) AS first_poll_id, max(poll_id) AS last_poll_id, count(DISTINCT poll_id) AS n_polls,
       min(poll_at) AS first_seen_at, max(poll_at) AS last_seen_at,
       max(poll_id) < (SELECT max(poll_id) FROM poll_log) AS gone_at_end
FROM poll_log WHERE entry_type = 'file' GROUP BY rel_path
