SELECT poll_id, count(*) AS n_new FROM (
  SELECT rel_path, min(poll_id) AS poll_id FROM poll_log WHERE entry_type = 'file' GROUP BY rel_path
) GROUP BY poll_id
