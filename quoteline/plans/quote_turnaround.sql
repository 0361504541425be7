-- Per quote request with an estimate: first estimate time, hours to it and number of estimates.
SELECT r.request_id, r.counsel_id, r.request_status, MIN(e.created_at) AS first_estimate_at,
       (epoch_us(MIN(e.created_at)) - epoch_us(r.created_at)) / 3600000000.0 AS hours_to_first_estimate,
       COUNT(*) AS estimates
FROM comparison_request r
JOIN comparison_request_vehicle v ON v.request_id = r.request_id
JOIN comparison_estimate e ON e.request_vehicle_id = v.request_vehicle_id
GROUP BY r.request_id, r.counsel_id, r.request_status, r.created_at
