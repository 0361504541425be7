-- Consultations whose current status differs from the last status in their log.
WITH ca AS (SELECT DISTINCT * FROM counsel_application),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY counsel_id ORDER BY created_at DESC, log_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM counsel_status_log))
SELECT ca.counsel_id, ca.counsel_status, r.new_counsel_status AS last_logged_status, r.created_at AS last_logged_at
FROM ca JOIN r ON r.counsel_id = ca.counsel_id AND r.rn = 1
WHERE ca.counsel_status IS DISTINCT FROM r.new_counsel_status
