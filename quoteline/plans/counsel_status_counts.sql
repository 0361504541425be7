-- Undeleted consultations per current status.
SELECT counsel_status AS status, COUNT(*) AS cnt
FROM (SELECT DISTINCT * FROM counsel_application) WHERE is_deleted = FALSE GROUP BY 1 ORDER BY 2 DESC
