-- Normalised phone numbers held by two or more distinct customers.
WITH p AS (
  SELECT customer_id, regexp_replace(customer_phone_number, '[^0-9]', '', 'g') AS d FROM customers
),
n AS (
  SELECT customer_id, CASE WHEN starts_with(d, '8210') THEN '0' || substr(d, 3) ELSE d END AS phone FROM p
)
SELECT phone, COUNT(DISTINCT customer_id) AS customer_cnt, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM n WHERE phone IS NOT NULL AND phone <> '' GROUP BY phone HAVING COUNT(DISTINCT customer_id) >= 2
