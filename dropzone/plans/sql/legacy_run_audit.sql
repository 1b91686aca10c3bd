WITH p AS (SELECT run_id, max(value) AS picked FROM task_results WHERE task_id = 'view_file' AND value IS NOT NULL GROUP BY 1),
m AS (SELECT run_id, max(value) AS reported FROM task_results WHERE task_id = 'move_data' AND value IS NOT NULL GROUP BY 1)
SELECT r.run_id, p.picked, m.reported,
       CASE WHEN p.picked IS NULL THEN 'unknown' WHEN p.picked = '' THEN 'no_data'
            WHEN EXISTS (SELECT 1 FROM archive_files a WHERE a.path = 'file:/srv/landing/archive/' || p.picked) THEN 'moved'
            ELSE 'reported_missing' END AS outcome
FROM intake_runs r LEFT JOIN p USING (run_id) LEFT JOIN m USING (run_id) WHERE r.mode = 'single'
