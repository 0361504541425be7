-- Members per business-card status, NULL its own group.
SELECT business_card_status AS status, COUNT(*) AS cnt FROM users GROUP BY 1 ORDER BY 2 DESC
