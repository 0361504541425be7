-- Rows read and distinct rows written per extract.
SELECT 'counsel_application' AS table_name, (SELECT COUNT(*) FROM counsel_application) AS rows_read,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM counsel_application)) AS rows_written
UNION ALL SELECT 'counsel_application_changes', (SELECT COUNT(*) FROM counsel_application_changes),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM counsel_application_changes))
UNION ALL SELECT 'counsel_status_log', (SELECT COUNT(*) FROM counsel_status_log),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM counsel_status_log))
UNION ALL SELECT 'counsel_vehicle', (SELECT COUNT(*) FROM counsel_vehicle),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM counsel_vehicle))
UNION ALL SELECT 'customers', (SELECT COUNT(*) FROM customers), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers))
UNION ALL SELECT 'users', (SELECT COUNT(*) FROM users), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM users))
UNION ALL SELECT 'manager', (SELECT COUNT(*) FROM manager), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM manager))
UNION ALL SELECT 'ad_point_transactions', (SELECT COUNT(*) FROM ad_point_transactions),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ad_point_transactions))
UNION ALL SELECT 'common_code', (SELECT COUNT(*) FROM common_code), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM common_code))
UNION ALL SELECT 'comparison_request', (SELECT COUNT(*) FROM comparison_request),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM comparison_request))
UNION ALL SELECT 'comparison_request_vehicle', (SELECT COUNT(*) FROM comparison_request_vehicle),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM comparison_request_vehicle))
UNION ALL SELECT 'comparison_estimate', (SELECT COUNT(*) FROM comparison_estimate),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM comparison_estimate))
