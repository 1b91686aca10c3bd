SELECT CAST(timezone('UTC', poll_at) AS DATE) AS day, count(*) AS n_rows, count(DISTINCT rel_path) AS approx_paths
FROM poll_log GROUP BY 1
