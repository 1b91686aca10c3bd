SELECT substr(path, 25) AS rel_path, 'out/' || substr(path, 25) AS target_path FROM inbox_files
