WITH p AS (SELECT poll_id, rel_path, entry_type, max(size_bytes) AS size FROM poll_log GROUP BY 1, 2, 3)
SELECT poll_id, count(*) FILTER (WHERE entry_type = 'file') AS n_files,
       CAST(coalesce(sum(size) FILTER (WHERE entry_type = 'file'), 0) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE entry_type = 'symlink') AS n_links
FROM p GROUP BY poll_id
