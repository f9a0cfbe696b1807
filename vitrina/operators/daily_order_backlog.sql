-- For every day with a change, each order's version of the highest change_id dated on or before it.
WITH versions AS (
  SELECT DISTINCT change_id, order_id, lower(trim(status)) AS status, total, CAST(updated_at AS DATE) AS day FROM shop_orders),
days AS (SELECT DISTINCT day FROM versions),
standing AS (
  SELECT d.day, v.order_id, max(v.change_id) AS change_id FROM days d JOIN versions v ON v.day <= d.day GROUP BY ALL)
SELECT s.day, v.status, count(*) AS orders, sum(v.total) AS total_amount
FROM standing s JOIN versions v USING (change_id) GROUP BY s.day, v.status
