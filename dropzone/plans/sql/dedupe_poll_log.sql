SELECT DISTINCT * FROM poll_log
