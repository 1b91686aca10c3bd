SELECT CAST(row_number() OVER (ORDER BY modification_time, rel_path) AS INTEGER) AS rank, rel_path, modification_time, length
FROM (SELECT substr(path, 25) AS rel_path, modification_time, length FROM inbox_files
      ORDER BY modification_time, rel_path LIMIT 20)
