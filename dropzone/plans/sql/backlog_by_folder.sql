WITH f AS (SELECT substr(path, 25) AS rel_path, length, modification_time FROM inbox_files)
SELECT CASE WHEN strpos(rel_path, '/') > 0 THEN split_part(rel_path, '/', 1) ELSE '' END AS folder,
       count(*) AS n_files, CAST(sum(length) AS BIGINT) AS total_bytes,
       min(modification_time) AS oldest_modified, max(modification_time) AS newest_modified
FROM f GROUP BY 1
