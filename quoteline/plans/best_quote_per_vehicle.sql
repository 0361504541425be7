-- Per requested vehicle: cheapest insurer in its latest estimate (ties to the first code).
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
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY estimate_id ORDER BY amount, insurer) AS rk FROM a)
SELECT request_vehicle_id, estimate_id,
       MAX(CASE WHEN rk = 1 THEN insurer END) AS best_insurer, MIN(amount) AS best_amount,
       COUNT(*) AS quotes, MAX(amount) - MIN(amount) AS spread
FROM ranked GROUP BY request_vehicle_id, estimate_id
