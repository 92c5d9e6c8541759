SELECT 'shop_orders' AS table_name, count(*) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT order_id FROM (SELECT order_id, customer_id, order_status, date_trunc('second', order_purchase_timestamp) AS order_purchase_timestamp, date_trunc('second', order_approved_at) AS order_approved_at, date_trunc('second', order_delivered_carrier_date) AS order_delivered_carrier_date, date_trunc('second', order_delivered_customer_date) AS order_delivered_customer_date, date_trunc('second', order_estimated_delivery_date) AS order_estimated_delivery_date, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM shop_orders
WHERE order_id IS NOT NULL AND batch_id IS NOT NULL))) AS rows_after
FROM (SELECT order_id, customer_id, order_status, date_trunc('second', order_purchase_timestamp) AS order_purchase_timestamp, date_trunc('second', order_approved_at) AS order_approved_at, date_trunc('second', order_delivered_carrier_date) AS order_delivered_carrier_date, date_trunc('second', order_delivered_customer_date) AS order_delivered_customer_date, date_trunc('second', order_estimated_delivery_date) AS order_estimated_delivery_date, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM shop_orders
WHERE order_id IS NOT NULL AND batch_id IS NOT NULL)
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM (SELECT order_id, CAST(order_item_id AS BIGINT) AS order_item_id, product_id, seller_id, date_trunc('second', shipping_limit_date) AS shipping_limit_date, price, freight_value, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM order_items
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND batch_id IS NOT NULL))) AS rows_after
FROM (SELECT order_id, CAST(order_item_id AS BIGINT) AS order_item_id, product_id, seller_id, date_trunc('second', shipping_limit_date) AS shipping_limit_date, price, freight_value, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM order_items
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND batch_id IS NOT NULL)
UNION ALL
SELECT 'order_payments' AS table_name, count(*) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM (SELECT order_id, CAST(payment_sequential AS BIGINT) AS payment_sequential, payment_type, payment_installments, payment_value, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM order_payments
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL AND batch_id IS NOT NULL))) AS rows_after
FROM (SELECT order_id, CAST(payment_sequential AS BIGINT) AS payment_sequential, payment_type, payment_installments, payment_value, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM order_payments
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL AND batch_id IS NOT NULL)
UNION ALL
SELECT 'order_reviews' AS table_name, count(*) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT order_id, review_id FROM (SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, date_trunc('second', review_creation_date) AS review_creation_date, date_trunc('second', review_answer_timestamp) AS review_answer_timestamp, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM order_reviews
WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND batch_id IS NOT NULL))) AS rows_after
FROM (SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, date_trunc('second', review_creation_date) AS review_creation_date, date_trunc('second', review_answer_timestamp) AS review_answer_timestamp, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM order_reviews
WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND batch_id IS NOT NULL)
UNION ALL
SELECT 'customers' AS table_name, count(*) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM (SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM customers
WHERE customer_id IS NOT NULL AND batch_id IS NOT NULL))) AS rows_after
FROM (SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM customers
WHERE customer_id IS NOT NULL AND batch_id IS NOT NULL)
UNION ALL
SELECT 'products' AS table_name, count(*) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT product_id FROM (SELECT product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM products
WHERE product_id IS NOT NULL AND batch_id IS NOT NULL))) AS rows_after
FROM (SELECT product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM products
WHERE product_id IS NOT NULL AND batch_id IS NOT NULL)
UNION ALL
SELECT 'sellers' AS table_name, count(*) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM (SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM sellers
WHERE seller_id IS NOT NULL AND batch_id IS NOT NULL))) AS rows_after
FROM (SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM sellers
WHERE seller_id IS NOT NULL AND batch_id IS NOT NULL)
UNION ALL
SELECT 'product_category_name_translation' AS table_name, count(*) AS rows_before,
  (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM (SELECT product_category_name, product_category_name_english, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM product_category_name_translation
WHERE product_category_name IS NOT NULL AND batch_id IS NOT NULL))) AS rows_after
FROM (SELECT product_category_name, product_category_name_english, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM product_category_name_translation
WHERE product_category_name IS NOT NULL AND batch_id IS NOT NULL)
