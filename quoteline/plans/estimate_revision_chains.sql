-- Each estimate's first revision, revision number and whether no estimate replaces it.
WITH RECURSIVE ca AS (SELECT DISTINCT estimate_id, parent_estimate_id FROM comparison_estimate),
n AS (
  SELECT a.estimate_id, CASE WHEN b.estimate_id IS NULL THEN NULL ELSE a.parent_estimate_id END AS parent
  FROM ca a LEFT JOIN ca b ON b.estimate_id = a.parent_estimate_id
),
walk(start, cur, depth, seen) AS (
  SELECT estimate_id, estimate_id, 0, [estimate_id] FROM n
  UNION ALL
  SELECT w.start, n.parent, w.depth + 1, list_append(w.seen, n.parent)
  FROM walk w JOIN n ON n.estimate_id = w.cur
  WHERE n.parent IS NOT NULL AND NOT list_contains(w.seen, n.parent)
),
ends AS (
  SELECT w.start, w.cur, w.depth, n.parent IS NULL AS is_root,
         ROW_NUMBER() OVER (PARTITION BY w.start ORDER BY w.depth DESC) AS rn
  FROM walk w JOIN n ON n.estimate_id = w.cur
)
SELECT start AS estimate_id, CASE WHEN is_root THEN cur END AS root_estimate_id,
       CAST(CASE WHEN is_root THEN depth END AS INTEGER) AS revision,
       start NOT IN (SELECT parent_estimate_id FROM comparison_estimate WHERE parent_estimate_id IS NOT NULL) AS is_latest
FROM ends WHERE rn = 1
