WITH current_orders AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY coalesce(updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10)) DESC, batch_id DESC, order_status DESC NULLS LAST, customer_id DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST) = 1
),
current_customers AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY coalesce(updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10)) DESC, batch_id DESC, customer_unique_id DESC NULLS LAST) = 1
),
bought AS (
  SELECT customer_unique_id AS person, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
  FROM current_orders JOIN current_customers USING (customer_id)
  WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
),
cohorts AS (SELECT person, min(month) AS cohort_month FROM bought GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_customers,
  count(DISTINCT person) AS active_customers, count(DISTINCT person) / cohort_customers AS retention
FROM bought JOIN cohorts USING (person) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_customers
