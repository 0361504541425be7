-- Per contract with a known dealer: counsel manager id versus the dealer's own manager id.
WITH ca AS (SELECT DISTINCT * FROM counsel_application)
SELECT ca.counsel_id, ca.user_id, ca.counsel_manager_id, u.manager_id AS dealer_manager_id,
       CASE WHEN ca.counsel_manager_id IS NOT NULL AND u.manager_id IS NOT NULL
             AND ca.counsel_manager_id <> u.manager_id THEN 'Y' ELSE 'N' END AS manager_mismatch
FROM ca JOIN users u ON u.id = ca.user_id
WHERE COALESCE(ca.is_deleted, FALSE) = FALSE AND ca.counsel_status IN ('ACCUMULATE_PENDING', 'JOIN_COMPLETED')
  AND EXISTS (SELECT 1 FROM counsel_status_log l WHERE l.counsel_id = ca.counsel_id)
