-- Per staff manager: consultations handled, contracts, cancellations and log entries.
WITH ca AS (SELECT DISTINCT * FROM counsel_application WHERE is_deleted IS DISTINCT FROM TRUE AND counsel_manager_id IS NOT NULL),
l AS (SELECT DISTINCT * FROM counsel_status_log),
ids AS (SELECT counsel_manager_id AS manager_id FROM ca UNION SELECT manager_id FROM l WHERE manager_id IS NOT NULL)
SELECT ids.manager_id, m.name AS manager_name,
       (SELECT COUNT(*) FROM ca WHERE ca.counsel_manager_id = ids.manager_id) AS consultations,
       (SELECT COUNT(*) FROM ca WHERE ca.counsel_manager_id = ids.manager_id
          AND ca.counsel_status IN ('ACCUMULATE_PENDING', 'JOIN_COMPLETED')) AS contracts,
       (SELECT COUNT(*) FROM ca WHERE ca.counsel_manager_id = ids.manager_id AND ca.counsel_status = 'JOIN_CANCELLED') AS cancellations,
       (SELECT COUNT(*) FROM l WHERE l.manager_id = ids.manager_id) AS log_entries
FROM ids LEFT JOIN manager m ON m.id = ids.manager_id
