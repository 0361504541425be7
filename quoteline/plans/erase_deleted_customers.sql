-- Rows that hold personal data of a deleted customer, and how much of it.
WITH gone AS (SELECT customer_id FROM customers WHERE is_deleted),
cases AS (SELECT counsel_id FROM counsel_application WHERE customer_id IN (FROM gone)),
cars AS (SELECT counsel_vehicle_id FROM counsel_vehicle WHERE counsel_id IN (FROM cases)),
requested AS (SELECT request_vehicle_id FROM comparison_request_vehicle WHERE counsel_vehicle_id IN (FROM cars)),
lost(table_name, row_id, held) AS (
  SELECT 'customers', customer_id, [customer_name, customer_phone_number, customer_sub_phone_number] FROM customers WHERE is_deleted
  UNION ALL SELECT 'ad_point_transactions', id, [customer_name, customer_phone_number] FROM ad_point_transactions WHERE customer_id IN (FROM gone)
  UNION ALL SELECT 'counsel_vehicle', counsel_vehicle_id, [license_plate_number, vin] FROM counsel_vehicle WHERE counsel_id IN (FROM cases)
  UNION ALL SELECT 'comparison_request_vehicle', request_vehicle_id, [owner_name, license_plate_number, vin]
    FROM comparison_request_vehicle WHERE counsel_vehicle_id IN (FROM cars)
  UNION ALL SELECT 'comparison_estimate', estimate_id, [owner_name] FROM comparison_estimate
    WHERE request_vehicle_id IN (FROM requested) OR counsel_id IN (FROM cases)
)
SELECT table_name, row_id, list_count(held) AS values_erased FROM lost WHERE list_count(held) > 0
