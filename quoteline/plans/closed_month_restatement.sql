-- How each consultation stood when its month closed, against today.
WITH live AS (SELECT DISTINCT counsel_id, counsel_status, join_completed_at FROM counsel_application WHERE is_deleted IS NOT TRUE),
months AS (
  SELECT v.counsel_id, v.counsel_status, date_trunc('month', COALESCE(MIN(l.created_at) FILTER (new_counsel_status = 'ACCUMULATE_PENDING'), v.join_completed_at))::DATE AS month
  FROM live v JOIN counsel_status_log l USING (counsel_id) GROUP BY v.counsel_id, v.counsel_status, v.join_completed_at
),
states AS (
  SELECT month, counsel_status IN ('ACCUMULATE_PENDING', 'JOIN_COMPLETED') AS now,
    COALESCE((SELECT ARG_MAX(l.new_counsel_status, (l.created_at, l.log_id)) FROM counsel_status_log l
              WHERE l.counsel_id = m.counsel_id AND l.created_at < m.month + INTERVAL 1 MONTH) IN ('ACCUMULATE_PENDING', 'JOIN_COMPLETED'), FALSE) AS thn,
    COALESCE((SELECT SUM(contract_amount) FROM counsel_vehicle v WHERE v.counsel_id = m.counsel_id AND v.is_deleted IS NOT TRUE), 0) AS premium
  FROM months m WHERE month IS NOT NULL
)
SELECT month, COUNT(*) FILTER (thn) AS closed_contracts, COUNT(*) FILTER (thn AND NOT now) AS lost_contracts,
  COUNT(*) FILTER (now AND NOT thn) AS added_contracts, COUNT(*) FILTER (now) AS current_contracts,
  COALESCE(SUM(premium) FILTER (thn), 0)::BIGINT AS closed_premium, COALESCE(SUM(premium) FILTER (thn AND NOT now), 0)::BIGINT AS lost_premium,
  COALESCE(SUM(premium) FILTER (now AND NOT thn), 0)::BIGINT AS added_premium, COALESCE(SUM(premium) FILTER (now), 0)::BIGINT AS current_premium
FROM states WHERE thn OR now GROUP BY month
