-- Per insurer over latest estimates: times quoted, times cheapest, times the customer joined it.
WITH members AS (
  SELECT e.estimate_id, e.request_vehicle_id, e.counsel_id, j.key AS insurer, j.value, j.type, j.id AS pos
  FROM comparison_estimate e, json_each(e.insurer_amounts) j
  WHERE json_valid(e.insurer_amounts) AND json_type(e.insurer_amounts) = 'OBJECT'
),
amounts AS (
  SELECT estimate_id, request_vehicle_id, counsel_id, insurer, CAST(value AS BIGINT) AS amount FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY estimate_id, insurer ORDER BY pos DESC) AS rn FROM members
  ) WHERE rn = 1 AND type IN ('UBIGINT', 'BIGINT')
),
latest AS (
  SELECT estimate_id FROM (
    SELECT estimate_id, ROW_NUMBER() OVER (PARTITION BY request_vehicle_id ORDER BY created_at DESC, estimate_id DESC) AS rn
    FROM comparison_estimate) WHERE rn = 1
),
a AS (SELECT * FROM amounts WHERE estimate_id IN (SELECT estimate_id FROM latest)),
best AS (
  SELECT estimate_id, insurer AS best_insurer FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY estimate_id ORDER BY amount, insurer) AS rk FROM a) WHERE rk = 1
),
ca AS (SELECT DISTINCT counsel_id, join_insurer_code FROM counsel_application WHERE is_deleted IS DISTINCT FROM TRUE)
SELECT a.insurer, COUNT(*) AS quoted, COUNT(*) FILTER (WHERE a.insurer = b.best_insurer) AS cheapest,
       COUNT(*) FILTER (WHERE a.insurer = ca.join_insurer_code) AS joined,
       COUNT(*) FILTER (WHERE a.insurer = b.best_insurer) / COUNT(*) AS cheapest_share
FROM a JOIN best b USING (estimate_id) LEFT JOIN ca ON ca.counsel_id = a.counsel_id
GROUP BY a.insurer
