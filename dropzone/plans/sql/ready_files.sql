WITH l AS (SELECT max(poll_id) AS last FROM poll_log),
r AS (SELECT p.* FROM poll_log p, l WHERE p.entry_type = 'file' AND p.poll_id IN (l.last, l.last - 1))
SELECT rel_path, min(size_bytes) AS size_bytes, min(modified_at) AS modified_at FROM r GROUP BY rel_path
HAVING count(DISTINCT poll_id) = 2 AND count(size_bytes) = count(*) AND count(modified_at) = count(*)
   AND min(size_bytes) = max(size_bytes) AND min(modified_at) = max(modified_at)
