WITH lo AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) = 1
),
lp AS (
  SELECT * FROM order_payments
  WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, payment_type DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST) = 1
)
SELECT p.payment_type,
  count(DISTINCT o.order_id) AS total_orders,
  count(*) AS total_payments,
  sum(p.payment_value) AS total_paid,
  CAST(sum(p.payment_installments) AS DOUBLE) / nullif(count(p.payment_installments), 0) AS avg_installments
FROM lo o JOIN lp p ON o.order_id = p.order_id
WHERE o.order_status = 'delivered'
GROUP BY 1
ORDER BY total_paid DESC NULLS LAST
