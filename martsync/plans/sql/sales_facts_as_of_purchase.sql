WITH current_orders AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY coalesce(updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10)) DESC, batch_id DESC, order_status DESC NULLS LAST, customer_id DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST) = 1
),
current_items AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id
    ORDER BY coalesce(updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10)) DESC, batch_id DESC, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, price DESC NULLS LAST) = 1
),
s AS (
  SELECT order_id, order_item_id, customer_id, seller_id, product_id, price, order_purchase_timestamp AS bought
  FROM current_orders JOIN current_items USING (order_id) WHERE order_status = 'delivered'
)
SELECT order_id, order_item_id, CAST(bought AS DATE) AS order_date,
  (SELECT v.customer_state FROM customers v WHERE v.customer_id = s.customer_id AND s.bought IS NOT NULL
   ORDER BY coalesce(v.updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(v.batch_id * 10)) <= s.bought DESC,
     CASE WHEN coalesce(v.updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(v.batch_id * 10)) <= s.bought THEN coalesce(v.updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(v.batch_id * 10)) END DESC,
     coalesce(v.updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(v.batch_id * 10)), v.batch_id DESC, v.customer_state DESC NULLS LAST LIMIT 1) AS customer_state,
  (SELECT v.seller_state FROM sellers v WHERE v.seller_id = s.seller_id AND s.bought IS NOT NULL
   ORDER BY coalesce(v.updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(v.batch_id * 10)) <= s.bought DESC,
     CASE WHEN coalesce(v.updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(v.batch_id * 10)) <= s.bought THEN coalesce(v.updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(v.batch_id * 10)) END DESC,
     coalesce(v.updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(v.batch_id * 10)), v.batch_id DESC, v.seller_state DESC NULLS LAST LIMIT 1) AS seller_state,
  (SELECT v.product_category_name FROM products v WHERE v.product_id = s.product_id AND s.bought IS NOT NULL
   ORDER BY coalesce(v.updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(v.batch_id * 10)) <= s.bought DESC,
     CASE WHEN coalesce(v.updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(v.batch_id * 10)) <= s.bought THEN coalesce(v.updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(v.batch_id * 10)) END DESC,
     coalesce(v.updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(v.batch_id * 10)), v.batch_id DESC, v.product_category_name DESC NULLS LAST LIMIT 1) AS product_category_name,
  price
FROM s
