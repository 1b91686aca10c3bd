WITH d AS (SELECT DISTINCT rel_path, poll_id FROM poll_log WHERE entry_type = 'file'),
g AS (SELECT *, poll_id - row_number() OVER (PARTITION BY rel_path ORDER BY poll_id) AS island FROM d),
r AS (SELECT rel_path, island, min(poll_id) AS start FROM g GROUP BY 1, 2)
SELECT rel_path, count(*) AS n_runs, (list(start ORDER BY start))[2] AS return_poll_id
FROM r GROUP BY rel_path HAVING count(*) >= 2
