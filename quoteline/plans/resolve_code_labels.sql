-- Per consultation: labels from code rows valid on 2026-10-01 (lowest sort number, then code id).
WITH ca AS (SELECT DISTINCT * FROM counsel_application),
v AS (
  SELECT group_code, common_code, common_code_name,
         ROW_NUMBER() OVER (PARTITION BY group_code, common_code ORDER BY sort_number, code_id NULLS FIRST) AS rn
  FROM common_code
  WHERE is_delete IS DISTINCT FROM TRUE AND is_active = TRUE
    AND (active_start_dt IS NULL OR active_start_dt <= DATE '2026-10-01')
    AND (active_end_dt IS NULL OR active_end_dt >= DATE '2026-10-01')
),
w AS (SELECT * FROM v WHERE rn = 1)
SELECT ca.counsel_id, ch.common_code_name AS channel_label, st.common_code_name AS status_label,
       ins.common_code_name AS insurer_label, us.common_code_name AS usage_label
FROM ca
LEFT JOIN w ch ON ch.group_code = 'CHANNEL' AND ch.common_code = ca.channel_path
LEFT JOIN w st ON st.group_code = 'COUNSEL_STATUS' AND st.common_code = ca.counsel_status
LEFT JOIN w ins ON ins.group_code = 'INSURER' AND ins.common_code = ca.join_insurer_code
LEFT JOIN w us ON us.group_code = 'VEHICLE_USAGE' AND us.common_code = ca.vehicle_usage_code
