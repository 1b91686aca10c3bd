WITH s AS (SELECT rel_path, poll_id, max(size_bytes) AS s FROM poll_log
           WHERE entry_type = 'file' AND size_bytes IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, lag(s) OVER (PARTITION BY rel_path ORDER BY poll_id) AS prev FROM s)
SELECT rel_path, CAST(sum(CASE WHEN prev IS NOT NULL AND prev <> s THEN 1 ELSE 0 END) AS BIGINT) AS n_changes,
       arg_min(s, poll_id) AS first_size, arg_max(s, poll_id) AS last_size
FROM c GROUP BY rel_path HAVING sum(CASE WHEN prev IS NOT NULL AND prev <> s THEN 1 ELSE 0 END) > 0
