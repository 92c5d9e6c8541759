SELECT table_name, source_rows, landed_rows, rejected_rows,
  CASE WHEN source_rows = landed_rows THEN 'match' ELSE 'mismatch' END AS status,
  source_rows = landed_rows + rejected_rows AS accounted
FROM (
SELECT 'shop_orders' AS table_name, count(*) AS source_rows,
  count(*) FILTER (WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS landed_rows,
  count(*) FILTER (WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rejected_rows
FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS source_rows,
  count(*) FILTER (WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN order_item_id IS NULL THEN 'order_item_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS landed_rows,
  count(*) FILTER (WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN order_item_id IS NULL THEN 'order_item_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rejected_rows
FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, count(*) AS source_rows,
  count(*) FILTER (WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN payment_sequential IS NULL THEN 'payment_sequential' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS landed_rows,
  count(*) FILTER (WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN payment_sequential IS NULL THEN 'payment_sequential' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rejected_rows
FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, count(*) AS source_rows,
  count(*) FILTER (WHERE CASE WHEN review_id IS NULL THEN 'review_id' WHEN order_id IS NULL THEN 'order_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS landed_rows,
  count(*) FILTER (WHERE CASE WHEN review_id IS NULL THEN 'review_id' WHEN order_id IS NULL THEN 'order_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rejected_rows
FROM order_reviews
UNION ALL
SELECT 'customers' AS table_name, count(*) AS source_rows,
  count(*) FILTER (WHERE CASE WHEN customer_id IS NULL THEN 'customer_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS landed_rows,
  count(*) FILTER (WHERE CASE WHEN customer_id IS NULL THEN 'customer_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rejected_rows
FROM customers
UNION ALL
SELECT 'products' AS table_name, count(*) AS source_rows,
  count(*) FILTER (WHERE CASE WHEN product_id IS NULL THEN 'product_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS landed_rows,
  count(*) FILTER (WHERE CASE WHEN product_id IS NULL THEN 'product_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rejected_rows
FROM products
UNION ALL
SELECT 'sellers' AS table_name, count(*) AS source_rows,
  count(*) FILTER (WHERE CASE WHEN seller_id IS NULL THEN 'seller_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS landed_rows,
  count(*) FILTER (WHERE CASE WHEN seller_id IS NULL THEN 'seller_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rejected_rows
FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, count(*) AS source_rows,
  count(*) FILTER (WHERE CASE WHEN geolocation_zip_code_prefix IS NULL THEN 'geolocation_zip_code_prefix' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS landed_rows,
  count(*) FILTER (WHERE CASE WHEN geolocation_zip_code_prefix IS NULL THEN 'geolocation_zip_code_prefix' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rejected_rows
FROM geolocation
UNION ALL
SELECT 'product_category_name_translation' AS table_name, count(*) AS source_rows,
  count(*) FILTER (WHERE CASE WHEN product_category_name IS NULL THEN 'product_category_name' WHEN batch_id IS NULL THEN 'batch_id' END IS NULL) AS landed_rows,
  count(*) FILTER (WHERE CASE WHEN product_category_name IS NULL THEN 'product_category_name' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL) AS rejected_rows
FROM product_category_name_translation
)
