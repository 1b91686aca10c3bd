WITH t AS (SELECT substr(path, 25) AS rel_path, decode(content) AS text FROM inbox_files WHERE try(decode(content)) IS NOT NULL),
s AS (SELECT rel_path, CASE WHEN text = '' THEN [] WHEN ends_with(text, chr(10)) THEN string_split(text, chr(10))[1:-2]
                            ELSE string_split(text, chr(10)) END AS parts FROM t)
SELECT rel_path, CAST(generate_subscripts(parts, 1) AS BIGINT) AS line_no, unnest(parts) AS line FROM s
