SELECT substr(path, 27) AS rel_path, length, modification_time, strpos(substr(path, 27), '/') = 0 AS at_root
FROM archive_files a
WHERE NOT EXISTS (SELECT 1 FROM move_receipts r WHERE r.status IN ('moved', 'already_moved') AND r.target_path = a.path)
