WITH f AS (SELECT DISTINCT run_id, rel_path, recorded_at,
             CASE WHEN error IS NULL THEN 'unknown'
                  ELSE regexp_replace(regexp_replace(split_part(error, ':', 1), '^\s+', ''), '\s+$', '') END AS error_kind
           FROM move_receipts WHERE status = 'failed')
SELECT error_kind, count(DISTINCT (run_id, rel_path)) AS n_files, count(DISTINCT run_id) AS n_runs, max(recorded_at) AS last_at
FROM f GROUP BY error_kind
