WITH bad_discounts AS (
  SELECT code IS NULL OR discount_type IS NULL OR value IS NULL OR length(code) > 50
         OR lower(rtrim(discount_type)) NOT IN ('percentage', 'fixed_amount')
         OR id IN (SELECT id FROM discounts GROUP BY id HAVING count(*) > 1)
         OR lower(rtrim(strip_accents(code))) IN (
              SELECT lower(rtrim(strip_accents(code))) FROM discounts WHERE code IS NOT NULL GROUP BY 1 HAVING count(*) > 1) AS bad
  FROM discounts),
bad_payments AS (
  SELECT order_id IS NULL OR amount IS NULL OR length(transaction_id) > 255
         OR lower(rtrim(status)) NOT IN ('pending', 'success', 'failed', 'refunded')
         OR id IN (SELECT id FROM payments GROUP BY id HAVING count(*) > 1)
         OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) AS bad
  FROM payments),
bad_addresses AS (
  SELECT user_id IS NULL OR street IS NULL OR city IS NULL OR country IS NULL OR postal_code IS NULL
         OR length(street) > 255 OR length(city) > 100 OR length(country) > 100 OR length(postal_code) > 20
         OR lower(rtrim(address_type)) NOT IN ('shipping', 'billing')
         OR id IN (SELECT id FROM addresses GROUP BY id HAVING count(*) > 1)
         OR lower(rtrim(user_id)) NOT IN (SELECT lower(rtrim(id)) FROM users WHERE id IS NOT NULL) AS bad
  FROM addresses),
rows AS (
  SELECT 'discounts' AS "table", bad FROM bad_discounts UNION ALL
  SELECT 'payments', bad FROM bad_payments UNION ALL SELECT 'addresses', bad FROM bad_addresses)
SELECT "table", count(*) AS rows_read, count(*) FILTER (NOT coalesce(bad, false)) AS rows_valid,
       count(*) FILTER (coalesce(bad, false)) AS rows_quarantined
FROM rows GROUP BY "table"
