-- Top three dealers by recognised premium within each primary affiliation.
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
d AS (
  SELECT c.counsel_id, c.user_id,
         COUNT(*) FILTER (WHERE NOT COALESCE(cv.exist_insurer_code = c.join_insurer_code, FALSE)) AS n,
         SUM(cv.contract_amount) FILTER (WHERE NOT COALESCE(cv.exist_insurer_code = c.join_insurer_code, FALSE)) AS prem
  FROM c JOIN counsel_vehicle cv ON cv.counsel_id = c.counsel_id AND cv.is_deleted IS DISTINCT FROM TRUE
  GROUP BY 1, 2
),
roll AS (SELECT user_id, SUM(prem) AS total_premium FROM d WHERE n > 0 AND user_id IS NOT NULL GROUP BY 1),
cand AS (
  SELECT u.primary_affiliation, u.id AS user_id, r.total_premium,
         ROW_NUMBER() OVER (PARTITION BY u.primary_affiliation ORDER BY r.total_premium DESC, u.id) AS rank
  FROM users u JOIN roll r ON r.user_id = u.id
  WHERE u.primary_affiliation IS NOT NULL AND r.total_premium IS NOT NULL
)
SELECT primary_affiliation, CAST(rank AS INTEGER) AS rank, user_id, total_premium FROM cand WHERE rank <= 3
