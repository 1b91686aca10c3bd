WITH v AS (SELECT run_id, bool_or(value <> '') AS any_pick FROM task_results
           WHERE task_id = 'view_file' AND value IS NOT NULL GROUP BY run_id)
SELECT r.run_id, r.mode, CASE WHEN r.mode = 'batch' THEN r.state <> 'skipped' ELSE v.any_pick END AS gate_passed
FROM intake_runs r LEFT JOIN v USING (run_id)
