SELECT 'shop_orders' AS table_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS copies,
  count(DISTINCT updated_at) + max(CASE WHEN updated_at IS NULL THEN 1 ELSE 0 END) AS versions
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, CAST(order_id AS VARCHAR) || '|' || CAST(order_item_id AS VARCHAR) AS key_value, count(*) AS copies,
  count(DISTINCT updated_at) + max(CASE WHEN updated_at IS NULL THEN 1 ELSE 0 END) AS versions
FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY order_id, order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'order_payments' AS table_name, CAST(order_id AS VARCHAR) || '|' || CAST(payment_sequential AS VARCHAR) AS key_value, count(*) AS copies,
  count(DISTINCT updated_at) + max(CASE WHEN updated_at IS NULL THEN 1 ELSE 0 END) AS versions
FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL GROUP BY order_id, payment_sequential HAVING count(*) > 1
UNION ALL
SELECT 'order_reviews' AS table_name, CAST(order_id AS VARCHAR) || '|' || CAST(review_id AS VARCHAR) AS key_value, count(*) AS copies,
  count(DISTINCT updated_at) + max(CASE WHEN updated_at IS NULL THEN 1 ELSE 0 END) AS versions
FROM order_reviews WHERE order_id IS NOT NULL AND review_id IS NOT NULL GROUP BY order_id, review_id HAVING count(*) > 1
UNION ALL
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS copies,
  count(DISTINCT updated_at) + max(CASE WHEN updated_at IS NULL THEN 1 ELSE 0 END) AS versions
FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'products' AS table_name, CAST(product_id AS VARCHAR) AS key_value, count(*) AS copies,
  count(DISTINCT updated_at) + max(CASE WHEN updated_at IS NULL THEN 1 ELSE 0 END) AS versions
FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'sellers' AS table_name, CAST(seller_id AS VARCHAR) AS key_value, count(*) AS copies,
  count(DISTINCT updated_at) + max(CASE WHEN updated_at IS NULL THEN 1 ELSE 0 END) AS versions
FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
UNION ALL
SELECT 'product_category_name_translation' AS table_name, CAST(product_category_name AS VARCHAR) AS key_value, count(*) AS copies,
  count(DISTINCT updated_at) + max(CASE WHEN updated_at IS NULL THEN 1 ELSE 0 END) AS versions
FROM product_category_name_translation WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) > 1
