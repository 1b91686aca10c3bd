WITH n AS (SELECT regexp_extract(path, '[^/]*$') AS name, length FROM inbox_files)
SELECT CASE WHEN strpos(substr(name, 2), '.') > 0 THEN lower(regexp_extract(name, '[^.]*$')) ELSE '' END AS extension,
       count(*) AS n_files, CAST(sum(length) AS BIGINT) AS total_bytes
FROM n GROUP BY 1
