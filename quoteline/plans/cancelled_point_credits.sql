-- Credits that belong to a consultation which is cancelled now.
SELECT counsel_id, user_id, COUNT(*) AS credits, SUM(amount)::BIGINT AS credited_points, MAX(created_at) AS last_credited_at,
  (SELECT MAX(l.created_at) FROM counsel_status_log l WHERE l.counsel_id = t.counsel_id AND l.new_counsel_status = 'JOIN_CANCELLED') AS cancelled_at
FROM ad_point_transactions t
WHERE type = 'ACCUMULATE' AND status = 'COMPLETED'
  AND counsel_id IN (SELECT counsel_id FROM counsel_application WHERE is_deleted IS NOT TRUE AND counsel_status = 'JOIN_CANCELLED')
GROUP BY counsel_id, user_id
