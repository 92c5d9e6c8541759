SELECT 'shop_orders' AS table_name, batch_id, count(*) AS rows_read,
  count(*) FILTER (WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS rows_landed,
  count(*) FILTER (WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rows_rejected,
  min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at,
  count(*) FILTER (WHERE updated_at IS NULL) AS null_stamped
FROM shop_orders GROUP BY batch_id
UNION ALL
SELECT 'order_items' AS table_name, batch_id, count(*) AS rows_read,
  count(*) FILTER (WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN order_item_id IS NULL THEN 'order_item_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS rows_landed,
  count(*) FILTER (WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN order_item_id IS NULL THEN 'order_item_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rows_rejected,
  min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at,
  count(*) FILTER (WHERE updated_at IS NULL) AS null_stamped
FROM order_items GROUP BY batch_id
UNION ALL
SELECT 'order_payments' AS table_name, batch_id, count(*) AS rows_read,
  count(*) FILTER (WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN payment_sequential IS NULL THEN 'payment_sequential' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS rows_landed,
  count(*) FILTER (WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN payment_sequential IS NULL THEN 'payment_sequential' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rows_rejected,
  min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at,
  count(*) FILTER (WHERE updated_at IS NULL) AS null_stamped
FROM order_payments GROUP BY batch_id
UNION ALL
SELECT 'order_reviews' AS table_name, batch_id, count(*) AS rows_read,
  count(*) FILTER (WHERE CASE WHEN review_id IS NULL THEN 'review_id' WHEN order_id IS NULL THEN 'order_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS rows_landed,
  count(*) FILTER (WHERE CASE WHEN review_id IS NULL THEN 'review_id' WHEN order_id IS NULL THEN 'order_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rows_rejected,
  min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at,
  count(*) FILTER (WHERE updated_at IS NULL) AS null_stamped
FROM order_reviews GROUP BY batch_id
UNION ALL
SELECT 'customers' AS table_name, batch_id, count(*) AS rows_read,
  count(*) FILTER (WHERE CASE WHEN customer_id IS NULL THEN 'customer_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS rows_landed,
  count(*) FILTER (WHERE CASE WHEN customer_id IS NULL THEN 'customer_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rows_rejected,
  min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at,
  count(*) FILTER (WHERE updated_at IS NULL) AS null_stamped
FROM customers GROUP BY batch_id
UNION ALL
SELECT 'products' AS table_name, batch_id, count(*) AS rows_read,
  count(*) FILTER (WHERE CASE WHEN product_id IS NULL THEN 'product_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS rows_landed,
  count(*) FILTER (WHERE CASE WHEN product_id IS NULL THEN 'product_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rows_rejected,
  min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at,
  count(*) FILTER (WHERE updated_at IS NULL) AS null_stamped
FROM products GROUP BY batch_id
UNION ALL
SELECT 'sellers' AS table_name, batch_id, count(*) AS rows_read,
  count(*) FILTER (WHERE CASE WHEN seller_id IS NULL THEN 'seller_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS rows_landed,
  count(*) FILTER (WHERE CASE WHEN seller_id IS NULL THEN 'seller_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rows_rejected,
  min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at,
  count(*) FILTER (WHERE updated_at IS NULL) AS null_stamped
FROM sellers GROUP BY batch_id
UNION ALL
SELECT 'geolocation' AS table_name, batch_id, count(*) AS rows_read,
  count(*) FILTER (WHERE CASE WHEN geolocation_zip_code_prefix IS NULL THEN 'geolocation_zip_code_prefix' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS rows_landed,
  count(*) FILTER (WHERE CASE WHEN geolocation_zip_code_prefix IS NULL THEN 'geolocation_zip_code_prefix' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rows_rejected,
  min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at,
  count(*) FILTER (WHERE updated_at IS NULL) AS null_stamped
FROM geolocation GROUP BY batch_id
UNION ALL
SELECT 'product_category_name_translation' AS table_name, batch_id, count(*) AS rows_read,
  count(*) FILTER (WHERE CASE WHEN product_category_name IS NULL THEN 'product_category_name' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS rows_landed,
  count(*) FILTER (WHERE CASE WHEN product_category_name IS NULL THEN 'product_category_name' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rows_rejected,
  min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at,
  count(*) FILTER (WHERE updated_at IS NULL) AS null_stamped
FROM product_category_name_translation GROUP BY batch_id
