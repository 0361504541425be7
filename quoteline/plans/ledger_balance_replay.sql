-- Completed ledger rows whose stored balance differs from a replay in id order.
WITH c AS (SELECT * FROM ad_point_transactions WHERE status = 'COMPLETED'),
r AS (
  SELECT id, user_id, remaining_amount,
         SUM(CASE type WHEN 'ACCUMULATE' THEN amount WHEN 'WITHDRAW' THEN -amount ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS replayed_balance
  FROM c
)
SELECT id, user_id, remaining_amount, CAST(replayed_balance AS BIGINT) AS replayed_balance
FROM r WHERE remaining_amount <> replayed_balance
