WITH c AS (SELECT run_id, CASE WHEN json_valid(conf) AND json_type(conf) = 'OBJECT' THEN conf END AS j FROM intake_runs),
v AS (SELECT run_id, j ->> '$.source_location' AS s, j ->> '$.target_location' AS t,
             CAST(j ->> '$.limit' AS BIGINT) AS lim, coalesce(CAST(j ->> '$.all_files' AS BOOLEAN), false) AS all_files FROM c)
SELECT run_id, s AS source_location, t AS target_location, lim AS "limit", all_files,
       CASE WHEN s IS NULL OR t IS NULL THEN NULL
            ELSE regexp_replace(t, '/$', '') = regexp_replace(s, '/$', '')
                 OR starts_with(regexp_replace(t, '/$', ''), regexp_replace(s, '/$', '') || '/') END AS target_inside_source
FROM v
