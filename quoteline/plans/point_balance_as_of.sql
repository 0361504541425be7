-- Each dealer's balance at 2026-01-01 00:00:00: completed rows up to then, highest id.
SELECT user_id, arg_max(remaining_amount, id) AS point_balance, COUNT(*) AS entries
FROM ad_point_transactions
WHERE status = 'COMPLETED' AND created_at <= TIMESTAMP '2026-01-01 00:00:00'
GROUP BY user_id
