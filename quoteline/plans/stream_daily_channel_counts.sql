-- New consultations per creation day and channel as written, each consultation once.
SELECT CAST(created_at AS DATE) AS day, channel_path, COUNT(DISTINCT counsel_id) AS consultations
FROM counsel_application GROUP BY 1, 2
