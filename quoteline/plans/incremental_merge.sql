-- Per consultation, the version with the greatest coalesce(updated_at, created_at); a change wins a tie.
WITH v AS (
  SELECT *, 0 AS src FROM counsel_application
  UNION ALL BY NAME
  SELECT *, 1 AS src FROM counsel_application_changes
),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY counsel_id ORDER BY COALESCE(updated_at, created_at) DESC, src DESC) AS rn FROM v
)
SELECT * EXCLUDE (src, rn) FROM r WHERE rn = 1
