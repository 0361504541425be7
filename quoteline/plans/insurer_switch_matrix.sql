-- Prior insurer against new insurer over live contract vehicles.
WITH ca AS (SELECT DISTINCT * FROM counsel_application),
pend AS (
  SELECT counsel_id, MIN(created_at) FILTER (WHERE new_counsel_status = 'ACCUMULATE_PENDING') AS pending_at
  FROM counsel_status_log GROUP BY counsel_id
),
c AS (
  SELECT ca.*, p.pending_at, COALESCE(p.pending_at, ca.join_completed_at) AS deal_at
  FROM ca JOIN pend p USING (counsel_id)
  WHERE ca.is_deleted IS DISTINCT FROM TRUE AND ca.counsel_status IN ('ACCUMULATE_PENDING', 'JOIN_COMPLETED')
)
SELECT cv.exist_insurer_code AS prior_insurer, c.join_insurer_code AS new_insurer, COUNT(*) AS vehicles,
       COALESCE(SUM(cv.contract_amount), 0) AS premium,
       COALESCE(cv.exist_insurer_code = c.join_insurer_code, FALSE) AS same_insurer
FROM c JOIN counsel_vehicle cv ON cv.counsel_id = c.counsel_id AND cv.is_deleted IS DISTINCT FROM TRUE
GROUP BY 1, 2, 5
