-- One row per estimate and insurer whose JSON value is an integer; the last repeated name wins.
WITH members AS (
  SELECT e.estimate_id, e.request_vehicle_id, e.counsel_id, j.key AS insurer, j.value, j.type, j.id AS pos
  FROM comparison_estimate e, json_each(e.insurer_amounts) j
  WHERE json_valid(e.insurer_amounts) AND json_type(e.insurer_amounts) = 'OBJECT'
),
amounts AS (
  SELECT estimate_id, request_vehicle_id, counsel_id, insurer, CAST(value AS BIGINT) AS amount FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY estimate_id, insurer ORDER BY pos DESC) AS rn FROM members
  ) WHERE rn = 1 AND type IN ('UBIGINT', 'BIGINT')
)
SELECT estimate_id, insurer, request_vehicle_id, counsel_id, amount FROM amounts
