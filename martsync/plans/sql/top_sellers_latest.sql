WITH lo AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) = 1
),
li AS (
  SELECT * FROM order_items
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST) = 1
)
SELECT i.seller_id,
  count(DISTINCT o.order_id) AS total_orders_sold,
  sum(i.price) AS total_revenue,
  CASE WHEN count(i.price) > 0 THEN CAST(sum(i.price) AS DOUBLE) / count(i.price) END AS avg_item_price
FROM lo o JOIN li i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered'
GROUP BY 1
ORDER BY total_revenue DESC NULLS LAST
