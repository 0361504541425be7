-- Per status: hours until the next logged change of the same consultation.
WITH l AS (SELECT DISTINCT * FROM counsel_status_log),
n AS (
  SELECT new_counsel_status,
         LEAD(created_at) OVER (PARTITION BY counsel_id ORDER BY created_at, log_id) AS next_at, created_at
  FROM l
)
SELECT new_counsel_status AS status, COUNT(*) AS entries,
       AVG(epoch_us(next_at) - epoch_us(created_at)) / 3600000000.0 AS avg_hours,
       MAX(epoch_us(next_at) - epoch_us(created_at)) / 3600000000.0 AS max_hours
FROM n WHERE next_at IS NOT NULL GROUP BY 1
