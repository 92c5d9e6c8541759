SELECT 'shop_orders' AS table_name, batch_id, CASE WHEN order_id IS NULL THEN 'order_id' WHEN batch_id IS NULL THEN 'batch_id' END AS reason, count(*) AS rejected_rows
FROM shop_orders WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL GROUP BY batch_id, 3
UNION ALL
SELECT 'order_items' AS table_name, batch_id, CASE WHEN order_id IS NULL THEN 'order_id' WHEN order_item_id IS NULL THEN 'order_item_id' WHEN batch_id IS NULL THEN 'batch_id' END AS reason, count(*) AS rejected_rows
FROM order_items WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN order_item_id IS NULL THEN 'order_item_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL GROUP BY batch_id, 3
UNION ALL
SELECT 'order_payments' AS table_name, batch_id, CASE WHEN order_id IS NULL THEN 'order_id' WHEN payment_sequential IS NULL THEN 'payment_sequential' WHEN batch_id IS NULL THEN 'batch_id' END AS reason, count(*) AS rejected_rows
FROM order_payments WHERE CASE WHEN order_id IS NULL THEN 'order_id' WHEN payment_sequential IS NULL THEN 'payment_sequential' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL GROUP BY batch_id, 3
UNION ALL
SELECT 'order_reviews' AS table_name, batch_id, CASE WHEN review_id IS NULL THEN 'review_id' WHEN order_id IS NULL THEN 'order_id' WHEN batch_id IS NULL THEN 'batch_id' END AS reason, count(*) AS rejected_rows
FROM order_reviews WHERE CASE WHEN review_id IS NULL THEN 'review_id' WHEN order_id IS NULL THEN 'order_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL GROUP BY batch_id, 3
UNION ALL
SELECT 'customers' AS table_name, batch_id, CASE WHEN customer_id IS NULL THEN 'customer_id' WHEN batch_id IS NULL THEN 'batch_id' END AS reason, count(*) AS rejected_rows
FROM customers WHERE CASE WHEN customer_id IS NULL THEN 'customer_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL GROUP BY batch_id, 3
UNION ALL
SELECT 'products' AS table_name, batch_id, CASE WHEN product_id IS NULL THEN 'product_id' WHEN batch_id IS NULL THEN 'batch_id' END AS reason, count(*) AS rejected_rows
FROM products WHERE CASE WHEN product_id IS NULL THEN 'product_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL GROUP BY batch_id, 3
UNION ALL
SELECT 'sellers' AS table_name, batch_id, CASE WHEN seller_id IS NULL THEN 'seller_id' WHEN batch_id IS NULL THEN 'batch_id' END AS reason, count(*) AS rejected_rows
FROM sellers WHERE CASE WHEN seller_id IS NULL THEN 'seller_id' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL GROUP BY batch_id, 3
UNION ALL
SELECT 'geolocation' AS table_name, batch_id, CASE WHEN geolocation_zip_code_prefix IS NULL THEN 'geolocation_zip_code_prefix' WHEN batch_id IS NULL THEN 'batch_id' END AS reason, count(*) AS rejected_rows
FROM geolocation WHERE CASE WHEN geolocation_zip_code_prefix IS NULL THEN 'geolocation_zip_code_prefix' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL GROUP BY batch_id, 3
UNION ALL
SELECT 'product_category_name_translation' AS table_name, batch_id, CASE WHEN product_category_name IS NULL THEN 'product_category_name' WHEN batch_id IS NULL THEN 'batch_id' END AS reason, count(*) AS rejected_rows
FROM product_category_name_translation WHERE CASE WHEN product_category_name IS NULL THEN 'product_category_name' WHEN batch_id IS NULL THEN 'batch_id' END IS NOT NULL GROUP BY batch_id, 3
