-- Per dealer with a completed ledger row: balance of the highest id, points used and earned.
WITH c AS (SELECT * FROM ad_point_transactions WHERE status = 'COMPLETED'),
latest AS (
  SELECT user_id, remaining_amount,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY id DESC) AS rn
  FROM c
)
SELECT l.user_id, l.remaining_amount AS point_balance,
       COALESCE((SELECT SUM(amount) FROM c WHERE c.user_id = l.user_id AND type = 'WITHDRAW'), 0) AS points_used,
       COALESCE((SELECT SUM(amount) FROM c WHERE c.user_id = l.user_id AND type = 'ACCUMULATE'), 0) AS points_earned
FROM latest l WHERE rn = 1
