-- Per dealer and ledger month: points earned, used, pending and rejected.
SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
       COALESCE(SUM(amount) FILTER (WHERE type = 'ACCUMULATE' AND status = 'COMPLETED'), 0) AS earned,
       COALESCE(SUM(amount) FILTER (WHERE type = 'WITHDRAW' AND status = 'COMPLETED'), 0) AS used,
       COALESCE(SUM(amount) FILTER (WHERE status = 'PENDING'), 0) AS pending,
       COALESCE(SUM(amount) FILTER (WHERE status = 'REJECTED'), 0) AS rejected
FROM ad_point_transactions GROUP BY 1, 2
