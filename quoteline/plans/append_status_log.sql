-- The insert-only history after every delivery: one row per log id.
SELECT DISTINCT * FROM counsel_status_log
