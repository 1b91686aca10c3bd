SELECT substr(path, 25) AS rel_path, regexp_extract(path, '[^/]*$') AS file_name FROM inbox_files
