-- Full path of each code row from its top ancestor down; ancestors resolved over distinct code ids
-- (a repeated id takes its smallest code and parent); cycles give NULL.
WITH RECURSIVE rows AS (SELECT * FROM common_code WHERE code_id IS NOT NULL),
ids AS (SELECT code_id, MIN(parent_code_id) AS parent_code_id, MIN(common_code) AS common_code FROM rows GROUP BY code_id),
n AS (
  SELECT a.code_id, a.common_code, CASE WHEN b.code_id IS NULL THEN NULL ELSE a.parent_code_id END AS parent
  FROM ids a LEFT JOIN ids b ON b.code_id = a.parent_code_id
),
walk(start, cur, depth, seen, path) AS (
  SELECT code_id, code_id, 0, [code_id], common_code FROM n
  UNION ALL
  SELECT w.start, p.code_id, w.depth + 1, list_append(w.seen, p.code_id), p.common_code || '/' || w.path
  FROM walk w JOIN n c ON c.code_id = w.cur JOIN n p ON p.code_id = c.parent
  WHERE NOT list_contains(w.seen, p.code_id)
),
ends AS (
  SELECT w.*, n.parent IS NULL AS is_root, ROW_NUMBER() OVER (PARTITION BY w.start ORDER BY w.depth DESC) AS rn
  FROM walk w JOIN n ON n.code_id = w.cur
),
anc AS (SELECT start AS code_id, CASE WHEN is_root THEN path END AS path, CASE WHEN is_root THEN depth END AS depth
        FROM ends WHERE rn = 1)
SELECT r.code_id, r.group_code,
       CASE WHEN a.code_id IS NULL THEN r.common_code WHEN a.path IS NOT NULL THEN a.path || '/' || r.common_code END AS path,
       CAST(CASE WHEN a.code_id IS NULL THEN 0 ELSE a.depth + 1 END AS INTEGER) AS depth
FROM rows r LEFT JOIN anc a ON a.code_id = r.parent_code_id
