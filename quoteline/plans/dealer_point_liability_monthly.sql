-- Every dealer's balance at every month end, then split by sign.
WITH moves AS (
  SELECT user_id, created_at, CASE type WHEN 'ACCUMULATE' THEN amount WHEN 'WITHDRAW' THEN -amount ELSE 0 END AS points
  FROM ad_point_transactions WHERE status = 'COMPLETED'
),
ends AS (
  SELECT unnest(generate_series(date_trunc('month', MIN(created_at))::TIMESTAMP, MAX(created_at), INTERVAL 1 MONTH))::DATE AS month FROM moves
),
balances AS (
  SELECT month, user_id, SUM(points) AS balance FROM ends JOIN moves ON created_at < month + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT month, SUM(balance)::BIGINT AS balance, SUM(GREATEST(balance, 0))::BIGINT AS owed, SUM(LEAST(balance, 0))::BIGINT AS overdrawn,
  COUNT(*) FILTER (balance > 0) AS dealers_owed
FROM balances GROUP BY month
