-- Members per business type, sub-type and role.
SELECT business_type, business_sub_type, role, COUNT(*) AS cnt FROM users GROUP BY 1, 2, 3 ORDER BY 4 DESC
