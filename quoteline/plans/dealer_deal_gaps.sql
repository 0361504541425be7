-- Per dealer with two or more contracts: longest gap in days between consecutive deal times.
WITH ca AS (SELECT DISTINCT * FROM counsel_application),
pend AS (
  SELECT counsel_id, MIN(created_at) FILTER (WHERE new_counsel_status = 'ACCUMULATE_PENDING') AS pending_at
  FROM counsel_status_log GROUP BY counsel_id
),
c AS (
  SELECT ca.*, p.pending_at, COALESCE(p.pending_at, ca.join_completed_at) AS deal_at
  FROM ca JOIN pend p USING (counsel_id)
  WHERE ca.is_deleted IS DISTINCT FROM TRUE AND ca.counsel_status IN ('ACCUMULATE_PENDING', 'JOIN_COMPLETED')
),
g AS (
  SELECT user_id, deal_at,
         (epoch_us(deal_at) - epoch_us(LAG(deal_at) OVER (PARTITION BY user_id ORDER BY deal_at))) / 86400000000.0 AS gap
  FROM c WHERE user_id IS NOT NULL AND deal_at IS NOT NULL
)
SELECT user_id, COUNT(*) AS contracts, MAX(gap) AS max_gap_days, MAX(deal_at) AS last_deal_at
FROM g GROUP BY user_id HAVING COUNT(*) >= 2
