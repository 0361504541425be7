-- Per policy-expiry month and channel: expiring completed contracts and those a live consultation renews.
WITH ca AS (SELECT DISTINCT * FROM counsel_application WHERE is_deleted IS DISTINCT FROM TRUE),
e AS (
  SELECT ca.*, EXISTS (SELECT 1 FROM ca r WHERE r.renewal_origin_counsel_id = ca.counsel_id) AS renewed
  FROM ca WHERE counsel_status = 'JOIN_COMPLETED' AND insurance_end_dt IS NOT NULL
)
SELECT CAST(date_trunc('month', insurance_end_dt) AS DATE) AS month,
       CASE channel_path WHEN 'DEALER_APP' THEN '딜러앱' WHEN 'RENEWAL' THEN '갱신' WHEN 'CS' THEN 'CS' ELSE '기타' END AS channel,
       COUNT(*) AS expiring, COUNT(*) FILTER (WHERE renewed) AS renewed,
       COUNT(*) FILTER (WHERE renewed) / COUNT(*) AS renewal_rate
FROM e GROUP BY 1, 2
