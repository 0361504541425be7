-- Dealers with a contract in [2026-01-01 - 60 days, 2026-01-01): contracts and latest deal time.
WITH ca AS (SELECT DISTINCT * FROM counsel_application),
pend AS (
  SELECT counsel_id, MIN(created_at) FILTER (WHERE new_counsel_status = 'ACCUMULATE_PENDING') AS pending_at
  FROM counsel_status_log GROUP BY counsel_id
),
c AS (
  SELECT ca.*, COALESCE(p.pending_at, ca.join_completed_at) AS deal_at
  FROM ca JOIN pend p USING (counsel_id)
  WHERE ca.is_deleted IS DISTINCT FROM TRUE AND ca.counsel_status IN ('ACCUMULATE_PENDING', 'JOIN_COMPLETED')
)
SELECT user_id, COUNT(*) AS contracts, MAX(deal_at) AS last_deal_at
FROM c WHERE user_id IS NOT NULL
  AND deal_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 60 DAY AND deal_at < TIMESTAMP '2026-01-01 00:00:00'
GROUP BY user_id
