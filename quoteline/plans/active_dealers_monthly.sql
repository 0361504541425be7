-- Per month: dealers with contracts, those passing the 60-day activity test, first-time dealers.
WITH ca AS (SELECT DISTINCT * FROM counsel_application),
pend AS (
  SELECT counsel_id, MIN(created_at) FILTER (WHERE new_counsel_status = 'ACCUMULATE_PENDING') AS pending_at
  FROM counsel_status_log GROUP BY counsel_id
),
c AS (
  SELECT ca.*, p.pending_at, COALESCE(p.pending_at, ca.join_completed_at) AS deal_at
  FROM ca JOIN pend p USING (counsel_id)
  WHERE ca.is_deleted IS DISTINCT FROM TRUE AND ca.counsel_status IN ('ACCUMULATE_PENDING', 'JOIN_COMPLETED')
),
a AS (
  SELECT x.counsel_id, x.user_id, x.deal_at,
         (SELECT COUNT(*) FROM c o WHERE o.user_id = x.user_id AND o.counsel_id <> x.counsel_id
            AND o.deal_at >= x.deal_at - INTERVAL 60 DAY AND o.deal_at < x.deal_at) AS prev
  FROM c x WHERE x.user_id IS NOT NULL AND x.deal_at IS NOT NULL
),
m AS (SELECT CAST(date_trunc('month', deal_at) AS DATE) AS month, user_id, prev FROM a),
firsts AS (SELECT user_id, MIN(month) AS first_month FROM m GROUP BY 1)
SELECT month, COUNT(DISTINCT user_id) AS dealers,
       COUNT(DISTINCT user_id) FILTER (WHERE prev > 0) AS active_dealers,
       COUNT(DISTINCT m.user_id) FILTER (WHERE m.month = f.first_month) AS new_dealers
FROM m JOIN firsts f USING (user_id) GROUP BY month
