-- The rule with the best claim to each member on 2026-10-01; deals as rolled up per dealer.
WITH grades AS (
  SELECT u.id, g.grade FROM users u JOIN member_grade_rule g ON g.business_type = u.business_type AND COALESCE(g.business_sub_type = u.business_sub_type, g.business_sub_type IS NULL)
  WHERE DATE '2026-10-01' BETWEEN g.valid_from AND COALESCE(g.valid_to, DATE '9999-12-31')
  QUALIFY ROW_NUMBER() OVER (PARTITION BY u.id ORDER BY g.business_sub_type IS NULL, g.valid_from DESC, g.grade_rule_id DESC) = 1
),
sold AS (
  SELECT a.user_id, a.counsel_id, SUM(v.contract_amount) AS premium
  FROM (SELECT DISTINCT * FROM counsel_application) a JOIN counsel_vehicle v USING (counsel_id)
  WHERE a.is_deleted IS NOT TRUE AND v.is_deleted IS NOT TRUE AND a.counsel_status IN ('ACCUMULATE_PENDING', 'JOIN_COMPLETED')
    AND (v.exist_insurer_code = a.join_insurer_code) IS NOT TRUE AND a.counsel_id IN (SELECT counsel_id FROM counsel_status_log)
  GROUP BY ALL
)
SELECT u.id AS member_id, u.user_name AS dealer_name, u.user_id AS login_id, u.business_type, u.business_sub_type, ANY_VALUE(g.grade) AS grade,
  COUNT(s.counsel_id) AS deal_count, COALESCE(SUM(s.premium), 0)::BIGINT AS total_premium
FROM users u LEFT JOIN manager m ON m.id = u.manager_id LEFT JOIN grades g ON g.id = u.id LEFT JOIN sold s ON s.user_id = u.id
WHERE u.business_card_status IS DISTINCT FROM 'REJECTED' AND u.is_performance_exclude IS NOT TRUE AND COALESCE(m.name, '') NOT LIKE '%테스트%'
GROUP BY ALL
