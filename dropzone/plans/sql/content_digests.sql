SELECT substr(path, 25) AS rel_path, length, md5(content) AS md5, sha256(content) AS sha256 FROM inbox_files
