WITH lo AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) = 1
),
lc AS (
  SELECT * FROM customers
  WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) = 1
),
d AS (
  SELECT c.customer_state, o.order_id,
    epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS took,
    o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
  FROM lo o JOIN lc c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered'
)
SELECT customer_state AS state,
  count(DISTINCT order_id) AS total_orders,
  count(took) AS timed_orders,
  CAST(sum(took) AS DOUBLE) / nullif(count(took), 0) / 86400000000.0 AS avg_delivery_days,
  count(CASE WHEN late THEN 1 END) AS late_orders
FROM d
GROUP BY 1
ORDER BY total_orders DESC, state
