-- Customers with masked names and phones: a star for each character, 40 at most.
SELECT customer_id, customer_number, customer_type,
       CASE WHEN customer_name IS NULL THEN NULL WHEN regexp_full_match(customer_name, '\*+') THEN '*' ELSE repeat('*', least(length(customer_name), 40)) END AS customer_name,
       CASE WHEN customer_phone_number IS NULL THEN NULL WHEN regexp_full_match(customer_phone_number, '\*+') THEN '*' ELSE repeat('*', least(length(customer_phone_number), 40)) END AS customer_phone_number,
       CASE WHEN customer_sub_phone_number IS NULL THEN NULL WHEN regexp_full_match(customer_sub_phone_number, '\*+') THEN '*' ELSE repeat('*', least(length(customer_sub_phone_number), 40)) END AS customer_sub_phone_number,
       is_deleted, created_at
FROM customers
