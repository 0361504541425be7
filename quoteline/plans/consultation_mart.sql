-- One wide row for each live consultation; code names are those of its creation date.
WITH names AS (SELECT *, COALESCE(active_start_dt, DATE '0001-01-01') AS since, COALESCE(active_end_dt, DATE '9999-12-31') AS until
               FROM common_code WHERE is_delete IS NOT TRUE AND is_active),
live AS (
  SELECT DISTINCT a.counsel_id, a.customer_id, a.user_id, a.created_at, a.counsel_status, a.channel_path, a.join_insurer_code, a.vehicle_usage_code, u.business_type
  FROM counsel_application a LEFT JOIN users u ON u.id = a.user_id WHERE a.is_deleted IS NOT TRUE
)
SELECT counsel_id, customer_id, user_id, created_at, counsel_status,
  (SELECT FIRST(common_code_name ORDER BY sort_number, code_id) FROM names
   WHERE group_code = 'CHANNEL' AND common_code = channel_path AND live.created_at::DATE BETWEEN since AND until) AS channel_label,
  (SELECT FIRST(common_code_name ORDER BY sort_number, code_id) FROM names
   WHERE group_code = 'INSURER' AND common_code = join_insurer_code AND live.created_at::DATE BETWEEN since AND until) AS insurer_label,
  (SELECT FIRST(common_code_name ORDER BY sort_number, code_id) FROM names
   WHERE group_code = 'VEHICLE_USAGE' AND common_code = vehicle_usage_code AND live.created_at::DATE BETWEEN since AND until) AS usage_label,
  (SELECT FIRST(common_code_name ORDER BY sort_number, code_id) FROM names
   WHERE group_code = 'BUSINESS_TYPE' AND common_code = business_type AND live.created_at::DATE BETWEEN since AND until) AS dealer_type_label,
  (SELECT MIN(l.created_at) FROM counsel_status_log l WHERE l.counsel_id = live.counsel_id AND new_counsel_status = 'ACCUMULATE_PENDING') AS pending_at,
  (SELECT MAX(l.created_at) FROM counsel_status_log l WHERE l.counsel_id = live.counsel_id AND new_counsel_status = 'JOIN_CANCELLED') AS cancelled_at,
  (SELECT COUNT(*) FROM counsel_vehicle v WHERE v.counsel_id = live.counsel_id AND is_deleted IS NOT TRUE) AS vehicles,
  COALESCE((SELECT SUM(contract_amount) FROM counsel_vehicle v WHERE v.counsel_id = live.counsel_id AND is_deleted IS NOT TRUE), 0)::BIGINT AS premium,
  (SELECT COUNT(*) FROM comparison_estimate e WHERE e.counsel_id = live.counsel_id) AS estimates,
  (SELECT MIN(e.created_at) FROM comparison_estimate e WHERE e.counsel_id = live.counsel_id) AS first_estimate_at,
  COALESCE((SELECT SUM(amount) FROM ad_point_transactions t WHERE t.counsel_id = live.counsel_id AND type = 'ACCUMULATE' AND status = 'COMPLETED'), 0)::BIGINT AS points_credited
FROM live
