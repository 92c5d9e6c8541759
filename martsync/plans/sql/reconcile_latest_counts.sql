SELECT 'shop_orders' AS table_name, count(*) AS landed_rows,
  (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS current_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS surplus_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL)) AS exact_repeats
FROM shop_orders WHERE order_id IS NOT NULL
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS landed_rows,
  (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS current_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS surplus_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS exact_repeats
FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
UNION ALL
SELECT 'order_payments' AS table_name, count(*) AS landed_rows,
  (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS current_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS surplus_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS exact_repeats
FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
UNION ALL
SELECT 'order_reviews' AS table_name, count(*) AS landed_rows,
  (SELECT count(*) FROM (SELECT DISTINCT order_id, review_id FROM order_reviews WHERE order_id IS NOT NULL AND review_id IS NOT NULL)) AS current_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, review_id FROM order_reviews WHERE order_id IS NOT NULL AND review_id IS NOT NULL)) AS surplus_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews WHERE order_id IS NOT NULL AND review_id IS NOT NULL)) AS exact_repeats
FROM order_reviews WHERE order_id IS NOT NULL AND review_id IS NOT NULL
UNION ALL
SELECT 'customers' AS table_name, count(*) AS landed_rows,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS current_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS surplus_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers WHERE customer_id IS NOT NULL)) AS exact_repeats
FROM customers WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'products' AS table_name, count(*) AS landed_rows,
  (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)) AS current_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)) AS surplus_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products WHERE product_id IS NOT NULL)) AS exact_repeats
FROM products WHERE product_id IS NOT NULL
UNION ALL
SELECT 'sellers' AS table_name, count(*) AS landed_rows,
  (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS current_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS surplus_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers WHERE seller_id IS NOT NULL)) AS exact_repeats
FROM sellers WHERE seller_id IS NOT NULL
UNION ALL
SELECT 'product_category_name_translation' AS table_name, count(*) AS landed_rows,
  (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM product_category_name_translation WHERE product_category_name IS NOT NULL)) AS current_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM product_category_name_translation WHERE product_category_name IS NOT NULL)) AS surplus_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_category_name_translation WHERE product_category_name IS NOT NULL)) AS exact_repeats
FROM product_category_name_translation WHERE product_category_name IS NOT NULL
