WITH current_orders AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY coalesce(updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10)) DESC, batch_id DESC, order_status DESC NULLS LAST) = 1
),
current_items AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id
    ORDER BY coalesce(updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10)) DESC, batch_id DESC, price DESC NULLS LAST, freight_value DESC NULLS LAST) = 1
),
current_payments AS (
  SELECT * FROM order_payments
  QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential
    ORDER BY coalesce(updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10)) DESC, batch_id DESC, payment_value DESC NULLS LAST) = 1
),
billed AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS billed FROM current_items GROUP BY ALL),
paid AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM current_payments GROUP BY ALL),
known AS (SELECT order_id, coalesce(billed, 0) AS billed, coalesce(paid, 0) AS paid FROM billed FULL JOIN paid USING (order_id))
SELECT order_id, order_status, billed, paid, paid - billed AS gap
FROM known LEFT JOIN current_orders USING (order_id)
WHERE paid <> billed
