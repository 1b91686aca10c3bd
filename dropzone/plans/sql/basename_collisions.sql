SELECT regexp_extract(path, '[^/]*$') AS file_name, count(*) AS n_paths, min(substr(path, 25)) AS first_rel_path
FROM inbox_files GROUP BY 1 HAVING count(*) >= 2
