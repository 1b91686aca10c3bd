SELECT substr(i.path, 25) AS rel_path, i.length AS inbox_length, a.length AS archive_length,
       i.content = a.content AS same_content, i.modification_time > a.modification_time AS inbox_newer
FROM inbox_files i JOIN archive_files a ON substr(i.path, 25) = substr(a.path, 27)
