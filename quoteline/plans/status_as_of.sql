-- Each consultation's status at 2026-01-01 00:00:00 from its log.
WITH l AS (SELECT DISTINCT * FROM counsel_status_log WHERE created_at <= TIMESTAMP '2026-01-01 00:00:00'),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY counsel_id ORDER BY created_at DESC, log_id DESC) AS rn FROM l)
SELECT counsel_id, new_counsel_status AS status, created_at AS since FROM r WHERE rn = 1
