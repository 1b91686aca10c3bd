SELECT rel_path, min(poll_at) AS first_seen_at, max(poll_id) = (SELECT max(poll_id) FROM poll_log) AS present_at_end
FROM poll_log WHERE entry_type = 'symlink' GROUP BY rel_path
