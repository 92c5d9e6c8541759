SELECT 'shop_orders' AS table_name, batch_id, n AS rows_delivered,
  max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark
FROM (SELECT batch_id, count(*) AS n, max(updated_at) AS mx FROM shop_orders GROUP BY batch_id)
UNION ALL
SELECT 'order_items' AS table_name, batch_id, n AS rows_delivered,
  max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark
FROM (SELECT batch_id, count(*) AS n, max(updated_at) AS mx FROM order_items GROUP BY batch_id)
UNION ALL
SELECT 'order_payments' AS table_name, batch_id, n AS rows_delivered,
  max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark
FROM (SELECT batch_id, count(*) AS n, max(updated_at) AS mx FROM order_payments GROUP BY batch_id)
UNION ALL
SELECT 'order_reviews' AS table_name, batch_id, n AS rows_delivered,
  max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark
FROM (SELECT batch_id, count(*) AS n, max(updated_at) AS mx FROM order_reviews GROUP BY batch_id)
UNION ALL
SELECT 'customers' AS table_name, batch_id, n AS rows_delivered,
  max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark
FROM (SELECT batch_id, count(*) AS n, max(updated_at) AS mx FROM customers GROUP BY batch_id)
UNION ALL
SELECT 'products' AS table_name, batch_id, n AS rows_delivered,
  max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark
FROM (SELECT batch_id, count(*) AS n, max(updated_at) AS mx FROM products GROUP BY batch_id)
UNION ALL
SELECT 'sellers' AS table_name, batch_id, n AS rows_delivered,
  max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark
FROM (SELECT batch_id, count(*) AS n, max(updated_at) AS mx FROM sellers GROUP BY batch_id)
UNION ALL
SELECT 'geolocation' AS table_name, batch_id, n AS rows_delivered,
  max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark
FROM (SELECT batch_id, count(*) AS n, max(updated_at) AS mx FROM geolocation GROUP BY batch_id)
UNION ALL
SELECT 'product_category_name_translation' AS table_name, batch_id, n AS rows_delivered,
  max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark
FROM (SELECT batch_id, count(*) AS n, max(updated_at) AS mx FROM product_category_name_translation GROUP BY batch_id)
