SELECT 'shop_orders' AS table_name, count(*) AS rows_read,
  count(*) FILTER (WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS rows_landed,
  count(*) FILTER (WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rows_rejected,
  max(updated_at) AS watermark
FROM shop_orders WHERE batch_id = 0
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS rows_read,
  count(*) FILTER (WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN order_item_id IS NULL THEN 'order_item_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS rows_landed,
  count(*) FILTER (WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN order_item_id IS NULL THEN 'order_item_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rows_rejected,
  max(updated_at) AS watermark
FROM order_items WHERE batch_id = 0
UNION ALL
SELECT 'order_payments' AS table_name, count(*) AS rows_read,
  count(*) FILTER (WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN payment_sequential IS NULL THEN 'payment_sequential' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS rows_landed,
  count(*) FILTER (WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN payment_sequential IS NULL THEN 'payment_sequential' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rows_rejected,
  max(updated_at) AS watermark
FROM order_payments WHERE batch_id = 0
UNION ALL
SELECT 'order_reviews' AS table_name, count(*) AS rows_read,
  count(*) FILTER (WHERE CASE WHEN review_id IS NULL THEN 'review_id' WHEN order_id IS NULL THEN 'order_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS rows_landed,
  count(*) FILTER (WHERE CASE WHEN review_id IS NULL THEN 'review_id' WHEN order_id IS NULL THEN 'order_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rows_rejected,
  max(updated_at) AS watermark
FROM order_reviews WHERE batch_id = 0
UNION ALL
SELECT 'customers' AS table_name, count(*) AS rows_read,
  count(*) FILTER (WHERE CASE WHEN customer_id IS NULL THEN 'customer_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS rows_landed,
  count(*) FILTER (WHERE CASE WHEN customer_id IS NULL THEN 'customer_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rows_rejected,
  max(updated_at) AS watermark
FROM customers WHERE batch_id = 0
UNION ALL
SELECT 'products' AS table_name, count(*) AS rows_read,
  count(*) FILTER (WHERE CASE WHEN product_id IS NULL THEN 'product_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS rows_landed,
  count(*) FILTER (WHERE CASE WHEN product_id IS NULL THEN 'product_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rows_rejected,
  max(updated_at) AS watermark
FROM products WHERE batch_id = 0
UNION ALL
SELECT 'sellers' AS table_name, count(*) AS rows_read,
  count(*) FILTER (WHERE CASE WHEN seller_id IS NULL THEN 'seller_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS rows_landed,
  count(*) FILTER (WHERE CASE WHEN seller_id IS NULL THEN 'seller_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rows_rejected,
  max(updated_at) AS watermark
FROM sellers WHERE batch_id = 0
UNION ALL
SELECT 'geolocation' AS table_name, count(*) AS rows_read,
  count(*) FILTER (WHERE CASE WHEN geolocation_zip_code_prefix IS NULL THEN 'geolocation_zip_code_prefix' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS rows_landed,
  count(*) FILTER (WHERE CASE WHEN geolocation_zip_code_prefix IS NULL THEN 'geolocation_zip_code_prefix' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rows_rejected,
  max(updated_at) AS watermark
FROM geolocation WHERE batch_id = 0
UNION ALL
SELECT 'product_category_name_translation' AS table_name, count(*) AS rows_read,
  count(*) FILTER (WHERE CASE WHEN product_category_name IS NULL THEN 'product_category_name' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS rows_landed,
  count(*) FILTER (WHERE CASE WHEN product_category_name IS NULL THEN 'product_category_name' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rows_rejected,
  max(updated_at) AS watermark
FROM product_category_name_translation WHERE batch_id = 0
