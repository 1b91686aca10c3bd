SELECT CAST(row_number() OVER (ORDER BY length DESC, rel_path) AS INTEGER) AS rank, rel_path, length
FROM (SELECT substr(path, 25) AS rel_path, length FROM inbox_files ORDER BY length DESC, rel_path LIMIT 20)
