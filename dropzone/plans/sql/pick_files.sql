SELECT CAST(row_number() OVER (ORDER BY rel_path) AS INTEGER) AS rank, rel_path, size_bytes
FROM (SELECT substr(path, 25) AS rel_path, length AS size_bytes FROM inbox_files ORDER BY rel_path LIMIT 10)
