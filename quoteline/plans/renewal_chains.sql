-- Each consultation's renewal root and depth, walking origin links; cycles give NULL.
WITH RECURSIVE ca AS (SELECT DISTINCT counsel_id, renewal_origin_counsel_id FROM counsel_application),
n AS (
  SELECT a.counsel_id, CASE WHEN b.counsel_id IS NULL THEN NULL ELSE a.renewal_origin_counsel_id END AS parent
  FROM ca a LEFT JOIN ca b ON b.counsel_id = a.renewal_origin_counsel_id
),
walk(start, cur, depth, seen) AS (
  SELECT counsel_id, counsel_id, 0, [counsel_id] FROM n
  UNION ALL
  SELECT w.start, n.parent, w.depth + 1, list_append(w.seen, n.parent)
  FROM walk w JOIN n ON n.counsel_id = w.cur
  WHERE n.parent IS NOT NULL AND NOT list_contains(w.seen, n.parent)
),
ends AS (
  SELECT w.start, w.cur, w.depth, n.parent IS NULL AS is_root,
         ROW_NUMBER() OVER (PARTITION BY w.start ORDER BY w.depth DESC) AS rn
  FROM walk w JOIN n ON n.counsel_id = w.cur
)
SELECT start AS counsel_id, CASE WHEN is_root THEN cur END AS root_counsel_id,
       CAST(CASE WHEN is_root THEN depth END AS INTEGER) AS depth
FROM ends WHERE rn = 1
