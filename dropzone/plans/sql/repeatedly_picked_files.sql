WITH v AS (SELECT value, run_id, min(pushed_at) AS picked_at FROM task_results
           WHERE task_id = 'view_file' AND value IS NOT NULL AND value <> '' GROUP BY 1, 2)
SELECT value AS file_name, count(*) AS n_runs, min(picked_at) AS first_pick_at,
       EXISTS (SELECT 1 FROM archive_files a WHERE a.path = 'file:/srv/landing/archive/' || value) AS in_archive_root
FROM v GROUP BY value HAVING count(*) >= 2
