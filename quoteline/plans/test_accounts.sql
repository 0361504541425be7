-- Members whose name or login marks them as test accounts.
SELECT id, user_id, user_name, business_type, is_deleted FROM users
WHERE user_name LIKE '%테스트%' OR user_id ILIKE '%test%'
