-- Per creation month and channel: created, quoted, contracted and currently cancelled consultations.
WITH ca AS (SELECT DISTINCT * FROM counsel_application WHERE is_deleted IS DISTINCT FROM TRUE)
SELECT CAST(date_trunc('month', ca.created_at) AS DATE) AS month,
       CASE ca.channel_path WHEN 'DEALER_APP' THEN '딜러앱' WHEN 'RENEWAL' THEN '갱신' WHEN 'CS' THEN 'CS' ELSE '기타' END AS channel,
       COUNT(*) AS created,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM counsel_status_log l WHERE l.counsel_id = ca.counsel_id
                                      AND l.new_counsel_status = 'QUOTE_SENT')) AS quoted,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM counsel_status_log l WHERE l.counsel_id = ca.counsel_id
                                      AND l.new_counsel_status IN ('ACCUMULATE_PENDING', 'JOIN_COMPLETED'))) AS contracted,
       COUNT(*) FILTER (WHERE ca.counsel_status = 'JOIN_CANCELLED') AS cancelled
FROM ca GROUP BY 1, 2
