-- Completed contracts expiring in [2026-10-01, +60 days) with no live renewal consultation.
WITH ca AS (SELECT DISTINCT * FROM counsel_application WHERE is_deleted IS DISTINCT FROM TRUE)
SELECT ca.counsel_id, ca.customer_id, ca.user_id, ca.insurance_end_dt, ca.join_insurer_code,
       (SELECT COUNT(*) FROM counsel_vehicle cv WHERE cv.counsel_id = ca.counsel_id AND cv.is_deleted IS DISTINCT FROM TRUE) AS vehicles,
       COALESCE((SELECT SUM(contract_amount) FROM counsel_vehicle cv
                 WHERE cv.counsel_id = ca.counsel_id AND cv.is_deleted IS DISTINCT FROM TRUE), 0) AS premium
FROM ca
WHERE ca.counsel_status = 'JOIN_COMPLETED'
  AND ca.insurance_end_dt >= DATE '2026-10-01' AND ca.insurance_end_dt < DATE '2026-10-01' + INTERVAL 60 DAY
  AND NOT EXISTS (SELECT 1 FROM ca r WHERE r.renewal_origin_counsel_id = ca.counsel_id)
