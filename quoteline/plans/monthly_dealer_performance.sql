-- Per dealer and deal month: recognised contracts, vehicles, premium and self/family contracts.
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
  SELECT c.counsel_id, c.user_id, c.deal_at, c.is_self_family_contract,
         COUNT(*) FILTER (WHERE NOT COALESCE(cv.exist_insurer_code = c.join_insurer_code, FALSE)) AS n,
         SUM(cv.contract_amount) FILTER (WHERE NOT COALESCE(cv.exist_insurer_code = c.join_insurer_code, FALSE)) AS prem
  FROM c JOIN counsel_vehicle cv ON cv.counsel_id = c.counsel_id AND cv.is_deleted IS DISTINCT FROM TRUE
  GROUP BY 1, 2, 3, 4
)
SELECT user_id, CAST(date_trunc('month', deal_at) AS DATE) AS month, COUNT(*) AS contracts, SUM(n) AS vehicles,
       COALESCE(SUM(prem), 0) AS premium, COUNT(*) FILTER (WHERE is_self_family_contract) AS self_family
FROM d WHERE n > 0 AND user_id IS NOT NULL AND deal_at IS NOT NULL
GROUP BY 1, 2
