-- Per masked column: rows of its table and values that are not NULL.
SELECT 'customers' AS table_name, unnest(['customer_name', 'customer_phone_number', 'customer_sub_phone_number']) AS column_name, COUNT(*) AS row_count,
  unnest([COUNT(customer_name), COUNT(customer_phone_number), COUNT(customer_sub_phone_number)]) AS masked_count FROM customers
UNION ALL SELECT 'ad_point_transactions', unnest(['customer_name', 'customer_phone_number']), COUNT(*),
  unnest([COUNT(customer_name), COUNT(customer_phone_number)]) FROM ad_point_transactions
UNION ALL SELECT 'counsel_vehicle', unnest(['license_plate_number', 'vin']), COUNT(*), unnest([COUNT(license_plate_number), COUNT(vin)]) FROM counsel_vehicle
UNION ALL SELECT 'comparison_request_vehicle', unnest(['owner_name', 'license_plate_number', 'vin']), COUNT(*),
  unnest([COUNT(owner_name), COUNT(license_plate_number), COUNT(vin)]) FROM comparison_request_vehicle
UNION ALL SELECT 'comparison_estimate', 'owner_name', COUNT(*), COUNT(owner_name) FROM comparison_estimate
UNION ALL SELECT 'users', unnest(['phone', 'email']), COUNT(*), unnest([COUNT(phone), COUNT(email)]) FROM users
UNION ALL SELECT 'manager', unnest(['phone', 'email']), COUNT(*), unnest([COUNT(phone), COUNT(email)]) FROM manager
