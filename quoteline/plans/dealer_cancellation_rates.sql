-- Per dealer: consultations that ever reached a contract and how many are now cancelled.
WITH ca AS (SELECT DISTINCT * FROM counsel_application),
k AS (
  SELECT * FROM ca WHERE is_deleted IS DISTINCT FROM TRUE AND user_id IS NOT NULL
    AND counsel_id IN (SELECT counsel_id FROM counsel_status_log
                       WHERE new_counsel_status IN ('ACCUMULATE_PENDING', 'JOIN_COMPLETED'))
)
SELECT user_id, COUNT(*) AS contracted, COUNT(*) FILTER (WHERE counsel_status = 'JOIN_CANCELLED') AS cancelled,
       COUNT(*) FILTER (WHERE counsel_status = 'JOIN_CANCELLED') / COUNT(*) AS cancel_rate
FROM k GROUP BY user_id
