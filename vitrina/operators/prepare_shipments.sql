WITH current AS (
  SELECT DISTINCT order_id, user_id, status, shipping_address_json AS given FROM shop_orders
  QUALIFY change_id = max(change_id) OVER (PARTITION BY order_id)),
own AS (
  SELECT order_id, CASE WHEN json_valid(given) THEN CAST(given AS JSON) END AS j FROM current),
complete AS (
  SELECT order_id, j FROM own
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.street') = 'VARCHAR' AND json_type(j, '$.city') = 'VARCHAR'
    AND json_type(j, '$.country') = 'VARCHAR' AND json_type(j, '$.postal_code') = 'VARCHAR'),
defaults AS (
  SELECT * FROM addresses WHERE is_default AND lower(rtrim(address_type)) = 'shipping'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, id DESC) = 1),
units AS (SELECT order_id, sum(quantity) AS units FROM order_items GROUP BY order_id)
SELECT c.order_id, c.user_id, u.first_name, u.last_name, u.phone, coalesce(n.units, 0) AS units,
       CASE WHEN o.j IS NOT NULL THEN o.j->>'$.street' ELSE d.street END AS street,
       CASE WHEN o.j IS NOT NULL THEN o.j->>'$.city' ELSE d.city END AS city,
       CASE WHEN o.j IS NOT NULL THEN o.j->>'$.country' ELSE d.country END AS country,
       CASE WHEN o.j IS NOT NULL THEN o.j->>'$.postal_code' ELSE d.postal_code END AS postal_code,
       CASE WHEN o.j IS NOT NULL THEN 'order' WHEN d.id IS NOT NULL THEN 'default' END AS address_source
FROM current c LEFT JOIN complete o USING (order_id) LEFT JOIN units n USING (order_id)
LEFT JOIN users u ON u.id = c.user_id LEFT JOIN defaults d ON d.user_id = c.user_id
WHERE lower(rtrim(c.status)) = 'paid'
