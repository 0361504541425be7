-- The consultation table after the whole change feed: latest version per consultation, a change winning ties.
WITH v AS (
  SELECT counsel_id, counsel_status, user_id, join_insurer_code, join_completed_at, is_deleted, updated_at, created_at, 0 AS src
  FROM counsel_application
  UNION ALL
  SELECT counsel_id, counsel_status, user_id, join_insurer_code, join_completed_at, is_deleted, updated_at, created_at, 1
  FROM counsel_application_changes
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY counsel_id ORDER BY COALESCE(updated_at, created_at) DESC, src DESC) AS rn FROM v)
SELECT counsel_id, counsel_status, user_id, join_insurer_code, join_completed_at, is_deleted, updated_at, created_at
FROM r WHERE rn = 1
