WITH contents AS (
  SELECT DISTINCT i.order_id, v.product_id FROM order_items i JOIN product_variants v ON v.id = i.variant_id),
alone AS (SELECT product_id, count(*) AS orders FROM contents GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM contents) / (a.orders * b.orders) AS lift
FROM pairs JOIN alone a ON a.product_id = product_a JOIN alone b ON b.product_id = product_b
