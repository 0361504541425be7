-- For each expired contract, whether any contract that renews it was closed within 60 days of its expiry.
WITH consultations AS (SELECT DISTINCT * FROM counsel_application WHERE is_deleted IS NOT TRUE),
deals AS (
  SELECT c.counsel_id, c.renewal_origin_counsel_id AS origin,
    COALESCE(MIN(l.created_at) FILTER (l.new_counsel_status = 'ACCUMULATE_PENDING'), ANY_VALUE(c.join_completed_at))::DATE AS closed_on
  FROM consultations c JOIN counsel_status_log l USING (counsel_id)
  WHERE c.counsel_status IN ('ACCUMULATE_PENDING', 'JOIN_COMPLETED') GROUP BY ALL
)
SELECT user_id, COUNT(*) AS expiring, COUNT(*) FILTER (renewed) AS renewed, COUNT(*) FILTER (renewed) / COUNT(*) AS renewal_rate
FROM (
  SELECT user_id, EXISTS (FROM deals d WHERE d.origin = c.counsel_id AND d.counsel_id <> c.counsel_id
                          AND d.closed_on BETWEEN c.insurance_end_dt - 60 AND c.insurance_end_dt + 60) AS renewed
  FROM consultations c WHERE counsel_status = 'JOIN_COMPLETED' AND user_id IS NOT NULL AND insurance_end_dt + 60 < DATE '2026-10-01'
) GROUP BY user_id
