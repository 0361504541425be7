-- Every quote of the joined insurer, newest first, one for each vehicle.
WITH quotes AS (
  SELECT estimate_id, request_vehicle_id, created_at, unnest(json_keys(doc)) AS insurer, doc
  FROM (SELECT *, TRY_CAST(insurer_amounts AS JSON) AS doc FROM comparison_estimate) WHERE json_type(doc) = 'OBJECT'
),
amounts AS (
  SELECT estimate_id, request_vehicle_id, created_at, insurer, json_extract(doc, '$."' || insurer || '"') AS amount FROM quotes
  WHERE json_type(json_extract(doc, '$."' || insurer || '"')) IN ('BIGINT', 'UBIGINT')
),
agreed AS (
  SELECT DISTINCT v.counsel_vehicle_id, v.counsel_id, a.join_insurer_code AS insurer, v.contract_amount AS premium
  FROM counsel_vehicle v JOIN counsel_application a USING (counsel_id)
  WHERE v.is_deleted IS NOT TRUE AND a.is_deleted IS NOT TRUE AND a.counsel_status IN ('ACCUMULATE_PENDING', 'JOIN_COMPLETED')
    AND v.contract_amount IS NOT NULL AND v.counsel_id IN (SELECT counsel_id FROM counsel_status_log)
)
SELECT counsel_vehicle_id, g.counsel_id, insurer, estimate_id, amount::BIGINT AS quoted_amount, premium, premium - amount::BIGINT AS gap
FROM agreed g JOIN comparison_request_vehicle r USING (counsel_vehicle_id) JOIN amounts q USING (request_vehicle_id, insurer)
QUALIFY ROW_NUMBER() OVER (PARTITION BY counsel_vehicle_id ORDER BY q.created_at DESC, estimate_id DESC) = 1
