SELECT md5(content) AS content_md5, min(length) AS length, count(*) AS n_files, min(substr(path, 25)) AS first_rel_path
FROM inbox_files WHERE length > 0 GROUP BY content HAVING count(*) >= 2
