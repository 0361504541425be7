-- Stored previous-to-new status transitions over distinct log rows.
SELECT previous_counsel_status AS previous, new_counsel_status AS new, COUNT(*) AS cnt
FROM (SELECT DISTINCT * FROM counsel_status_log) GROUP BY 1, 2 ORDER BY 3 DESC
