-- Per source table: its keys over all deliveries, and the latest row time.
WITH seen(table_name, key, changed_at) AS (
  SELECT 'counsel_application', counsel_id::VARCHAR, COALESCE(updated_at, created_at)
  FROM (FROM counsel_application UNION ALL BY NAME FROM counsel_application_changes)
  UNION ALL SELECT 'counsel_status_log', log_id::VARCHAR, created_at FROM counsel_status_log
  UNION ALL SELECT 'counsel_vehicle', counsel_vehicle_id::VARCHAR, COALESCE(updated_at, created_at) FROM counsel_vehicle
  UNION ALL SELECT 'customers', customer_id::VARCHAR, COALESCE(updated_at, created_at) FROM customers
  UNION ALL SELECT 'users', id::VARCHAR, COALESCE(update_at, created_at) FROM users
  UNION ALL SELECT 'manager', id::VARCHAR, COALESCE(updated_at, created_at) FROM manager
  UNION ALL SELECT 'ad_point_transactions', id::VARCHAR, COALESCE(updated_at, created_at) FROM ad_point_transactions
  UNION ALL SELECT 'common_code', hash(c)::VARCHAR, COALESCE(updated_at, created_at) FROM common_code c
  UNION ALL SELECT 'comparison_request', request_id::VARCHAR, COALESCE(updated_at, created_at) FROM comparison_request
  UNION ALL SELECT 'comparison_request_vehicle', request_vehicle_id::VARCHAR, created_at FROM comparison_request_vehicle
  UNION ALL SELECT 'comparison_estimate', estimate_id::VARCHAR, created_at FROM comparison_estimate
)
SELECT table_name, COUNT(DISTINCT key) AS row_count, MAX(changed_at) AS high_water_mark FROM seen GROUP BY table_name
