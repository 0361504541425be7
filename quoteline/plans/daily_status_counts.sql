-- For every day between the first and last log date: consultations per status at the end of the day.
WITH l AS (SELECT DISTINCT * FROM counsel_status_log),
days AS (
  SELECT CAST(d AS DATE) AS day FROM range(
    (SELECT CAST(MIN(created_at) AS DATE) FROM l),
    (SELECT CAST(MAX(created_at) AS DATE) FROM l) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
ranked AS (
  SELECT days.day, l.counsel_id, l.new_counsel_status,
         ROW_NUMBER() OVER (PARTITION BY days.day, l.counsel_id ORDER BY l.created_at DESC, l.log_id DESC) AS rn
  FROM days JOIN l ON l.created_at < days.day + INTERVAL 1 DAY
)
SELECT day, new_counsel_status AS status, COUNT(*) AS cnt FROM ranked WHERE rn = 1 GROUP BY 1, 2
