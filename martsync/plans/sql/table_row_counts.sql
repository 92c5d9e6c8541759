SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, count(*) AS row_count FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, count(*) AS row_count FROM order_reviews
UNION ALL
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL
SELECT 'sellers' AS table_name, count(*) AS row_count FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, count(*) AS row_count FROM geolocation
UNION ALL
SELECT 'product_category_name_translation' AS table_name, count(*) AS row_count FROM product_category_name_translation
