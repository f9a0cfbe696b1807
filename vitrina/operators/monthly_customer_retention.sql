WITH current AS (
  SELECT order_id, arg_max(user_id, change_id) AS user_id, arg_max(created_at, change_id) AS created_at
  FROM shop_orders GROUP BY order_id),
active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM current),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS customers, cohort_size,
       count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size
