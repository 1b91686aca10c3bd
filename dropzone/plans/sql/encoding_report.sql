WITH b AS (SELECT substr(path, 25) AS rel_path, hex(content) AS h, regexp_extract_all(hex(content), '..') AS bytes,
                  content FROM inbox_files WHERE length > 0)
SELECT rel_path,
       starts_with(h, '1F8B') AS is_gzip,
       starts_with(h, 'EFBBBF') AS has_bom,
       try(decode(content)) IS NOT NULL AS valid_utf8,
       list_contains(bytes, '0D') AS has_cr,
       list_contains(bytes, '00') AS has_nul,
       ends_with(h, '0A') AS ends_with_lf,
       CAST(len(list_filter(bytes, lambda x: x = '0A')) + CASE WHEN ends_with(h, '0A') THEN 0 ELSE 1 END AS BIGINT) AS n_lines
FROM b
