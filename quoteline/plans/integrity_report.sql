-- Failing data-quality checks: NULL or repeated keys, orphaned references, unknown codes.
SELECT * FROM (
  SELECT 'null_key' AS "check", 'counsel_application' AS target, (SELECT COUNT(*) FROM counsel_application WHERE counsel_id IS NULL) AS violations
  UNION ALL SELECT 'repeated_key', 'counsel_application', (SELECT COUNT(*) - COUNT(DISTINCT counsel_id) FROM (SELECT DISTINCT * FROM counsel_application WHERE counsel_id IS NOT NULL))
  UNION ALL SELECT 'null_key' AS "check", 'counsel_status_log' AS target, (SELECT COUNT(*) FROM counsel_status_log WHERE log_id IS NULL) AS violations
  UNION ALL SELECT 'repeated_key', 'counsel_status_log', (SELECT COUNT(*) - COUNT(DISTINCT log_id) FROM (SELECT DISTINCT * FROM counsel_status_log WHERE log_id IS NOT NULL))
  UNION ALL SELECT 'null_key' AS "check", 'counsel_vehicle' AS target, (SELECT COUNT(*) FROM counsel_vehicle WHERE counsel_vehicle_id IS NULL) AS violations
  UNION ALL SELECT 'repeated_key', 'counsel_vehicle', (SELECT COUNT(*) - COUNT(DISTINCT counsel_vehicle_id) FROM (SELECT DISTINCT * FROM counsel_vehicle WHERE counsel_vehicle_id IS NOT NULL))
  UNION ALL SELECT 'null_key' AS "check", 'customers' AS target, (SELECT COUNT(*) FROM customers WHERE customer_id IS NULL) AS violations
  UNION ALL SELECT 'repeated_key', 'customers', (SELECT COUNT(*) - COUNT(DISTINCT customer_id) FROM (SELECT DISTINCT * FROM customers WHERE customer_id IS NOT NULL))
  UNION ALL SELECT 'null_key' AS "check", 'users' AS target, (SELECT COUNT(*) FROM users WHERE id IS NULL) AS violations
  UNION ALL SELECT 'repeated_key', 'users', (SELECT COUNT(*) - COUNT(DISTINCT id) FROM (SELECT DISTINCT * FROM users WHERE id IS NOT NULL))
  UNION ALL SELECT 'null_key' AS "check", 'manager' AS target, (SELECT COUNT(*) FROM manager WHERE id IS NULL) AS violations
  UNION ALL SELECT 'repeated_key', 'manager', (SELECT COUNT(*) - COUNT(DISTINCT id) FROM (SELECT DISTINCT * FROM manager WHERE id IS NOT NULL))
  UNION ALL SELECT 'null_key' AS "check", 'ad_point_transactions' AS target, (SELECT COUNT(*) FROM ad_point_transactions WHERE id IS NULL) AS violations
  UNION ALL SELECT 'repeated_key', 'ad_point_transactions', (SELECT COUNT(*) - COUNT(DISTINCT id) FROM (SELECT DISTINCT * FROM ad_point_transactions WHERE id IS NOT NULL))
  UNION ALL SELECT 'null_key' AS "check", 'comparison_request' AS target, (SELECT COUNT(*) FROM comparison_request WHERE request_id IS NULL) AS violations
  UNION ALL SELECT 'repeated_key', 'comparison_request', (SELECT COUNT(*) - COUNT(DISTINCT request_id) FROM (SELECT DISTINCT * FROM comparison_request WHERE request_id IS NOT NULL))
  UNION ALL SELECT 'null_key' AS "check", 'comparison_request_vehicle' AS target, (SELECT COUNT(*) FROM comparison_request_vehicle WHERE request_vehicle_id IS NULL) AS violations
  UNION ALL SELECT 'repeated_key', 'comparison_request_vehicle', (SELECT COUNT(*) - COUNT(DISTINCT request_vehicle_id) FROM (SELECT DISTINCT * FROM comparison_request_vehicle WHERE request_vehicle_id IS NOT NULL))
  UNION ALL SELECT 'null_key' AS "check", 'comparison_estimate' AS target, (SELECT COUNT(*) FROM comparison_estimate WHERE estimate_id IS NULL) AS violations
  UNION ALL SELECT 'repeated_key', 'comparison_estimate', (SELECT COUNT(*) - COUNT(DISTINCT estimate_id) FROM (SELECT DISTINCT * FROM comparison_estimate WHERE estimate_id IS NOT NULL))
  UNION ALL SELECT 'orphan', 'counsel_application.customer_id->customers.customer_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM counsel_application) x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers y WHERE y.customer_id = x.customer_id))
  UNION ALL SELECT 'orphan', 'counsel_application.user_id->users.id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM counsel_application) x WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.user_id))
  UNION ALL SELECT 'orphan', 'counsel_application.counsel_manager_id->manager.id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM counsel_application) x WHERE x.counsel_manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM manager y WHERE y.id = x.counsel_manager_id))
  UNION ALL SELECT 'orphan', 'counsel_vehicle.counsel_id->counsel_application.counsel_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM counsel_vehicle) x WHERE x.counsel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM counsel_application y WHERE y.counsel_id = x.counsel_id))
  UNION ALL SELECT 'orphan', 'counsel_status_log.counsel_id->counsel_application.counsel_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM counsel_status_log) x WHERE x.counsel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM counsel_application y WHERE y.counsel_id = x.counsel_id))
  UNION ALL SELECT 'orphan', 'comparison_request.counsel_id->counsel_application.counsel_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM comparison_request) x WHERE x.counsel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM counsel_application y WHERE y.counsel_id = x.counsel_id))
  UNION ALL SELECT 'orphan', 'ad_point_transactions.user_id->users.id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ad_point_transactions) x WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.id = x.user_id))
  UNION ALL SELECT 'orphan', 'comparison_request_vehicle.request_id->comparison_request.request_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM comparison_request_vehicle) x WHERE x.request_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM comparison_request y WHERE y.request_id = x.request_id))
  UNION ALL SELECT 'orphan', 'comparison_estimate.request_vehicle_id->comparison_request_vehicle.request_vehicle_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM comparison_estimate) x WHERE x.request_vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM comparison_request_vehicle y WHERE y.request_vehicle_id = x.request_vehicle_id))
  UNION ALL SELECT 'unknown_code', 'counsel_application.counsel_status', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM counsel_application) WHERE counsel_status IS NOT NULL AND counsel_status NOT IN ('CONSULTING', 'QUOTE_SENT', 'ACCUMULATE_PENDING', 'JOIN_COMPLETED', 'JOIN_CANCELLED', 'CLOSED'))
  UNION ALL SELECT 'unknown_code', 'users.business_card_status', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM users) WHERE business_card_status IS NOT NULL AND business_card_status NOT IN ('APPROVED', 'REJECTED', 'PENDING', 'RE_SUBMITTED'))
  UNION ALL SELECT 'unknown_code', 'ad_point_transactions.type', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ad_point_transactions) WHERE type IS NOT NULL AND type NOT IN ('ACCUMULATE', 'WITHDRAW'))
  UNION ALL SELECT 'unknown_code', 'ad_point_transactions.status', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ad_point_transactions) WHERE status IS NOT NULL AND status NOT IN ('COMPLETED', 'PENDING', 'REJECTED'))
  UNION ALL SELECT 'unknown_code', 'ad_point_transactions.source', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ad_point_transactions) WHERE source IS NOT NULL AND source NOT IN ('SYSTEM', 'EVENT'))
) WHERE violations > 0
