SELECT substr(path, 25) AS rel_path,
       CAST(len(list_filter(regexp_extract_all(hex(content), '..'), lambda x: x = '0A')) AS BIGINT) AS n_newlines
FROM inbox_files
