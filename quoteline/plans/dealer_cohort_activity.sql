-- Members by joining month: how many close contracts in each month offset.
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
cohorts AS (SELECT id, CAST(date_trunc('month', created_at) AS DATE) AS cohort FROM users),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT co.cohort, CAST(datediff('month', co.cohort, CAST(date_trunc('month', c.deal_at) AS DATE)) AS INTEGER) AS "offset",
       s.cohort_size, COUNT(DISTINCT co.id) AS active
FROM cohorts co JOIN c ON c.user_id = co.id AND c.deal_at IS NOT NULL
JOIN sizes s ON s.cohort = co.cohort
GROUP BY 1, 2, 3
