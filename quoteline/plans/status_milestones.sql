-- Per consultation with a log row: first pending, first completion, last cancellation, distinct rows.
SELECT counsel_id,
       MIN(created_at) FILTER (WHERE new_counsel_status = 'ACCUMULATE_PENDING') AS pending_at,
       MIN(created_at) FILTER (WHERE new_counsel_status = 'JOIN_COMPLETED') AS completed_at,
       MAX(created_at) FILTER (WHERE new_counsel_status = 'JOIN_CANCELLED') AS cancelled_at,
       COUNT(DISTINCT log_id) AS log_rows
FROM counsel_status_log
GROUP BY counsel_id
