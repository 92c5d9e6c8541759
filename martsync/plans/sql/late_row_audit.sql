SELECT 'shop_orders' AS table_name, f.batch_id, m.prior_mark, count(*) AS late_rows, min(f.updated_at) AS oldest_late
FROM shop_orders f JOIN (
  SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mark
  FROM (SELECT batch_id, max(updated_at) AS mx FROM shop_orders GROUP BY batch_id)
) m ON f.batch_id = m.batch_id
WHERE f.updated_at <= m.prior_mark
GROUP BY f.batch_id, m.prior_mark
UNION ALL
SELECT 'order_items' AS table_name, f.batch_id, m.prior_mark, count(*) AS late_rows, min(f.updated_at) AS oldest_late
FROM order_items f JOIN (
  SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mark
  FROM (SELECT batch_id, max(updated_at) AS mx FROM order_items GROUP BY batch_id)
) m ON f.batch_id = m.batch_id
WHERE f.updated_at <= m.prior_mark
GROUP BY f.batch_id, m.prior_mark
UNION ALL
SELECT 'order_payments' AS table_name, f.batch_id, m.prior_mark, count(*) AS late_rows, min(f.updated_at) AS oldest_late
FROM order_payments f JOIN (
  SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mark
  FROM (SELECT batch_id, max(updated_at) AS mx FROM order_payments GROUP BY batch_id)
) m ON f.batch_id = m.batch_id
WHERE f.updated_at <= m.prior_mark
GROUP BY f.batch_id, m.prior_mark
UNION ALL
SELECT 'order_reviews' AS table_name, f.batch_id, m.prior_mark, count(*) AS late_rows, min(f.updated_at) AS oldest_late
FROM order_reviews f JOIN (
  SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mark
  FROM (SELECT batch_id, max(updated_at) AS mx FROM order_reviews GROUP BY batch_id)
) m ON f.batch_id = m.batch_id
WHERE f.updated_at <= m.prior_mark
GROUP BY f.batch_id, m.prior_mark
UNION ALL
SELECT 'customers' AS table_name, f.batch_id, m.prior_mark, count(*) AS late_rows, min(f.updated_at) AS oldest_late
FROM customers f JOIN (
  SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mark
  FROM (SELECT batch_id, max(updated_at) AS mx FROM customers GROUP BY batch_id)
) m ON f.batch_id = m.batch_id
WHERE f.updated_at <= m.prior_mark
GROUP BY f.batch_id, m.prior_mark
UNION ALL
SELECT 'products' AS table_name, f.batch_id, m.prior_mark, count(*) AS late_rows, min(f.updated_at) AS oldest_late
FROM products f JOIN (
  SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mark
  FROM (SELECT batch_id, max(updated_at) AS mx FROM products GROUP BY batch_id)
) m ON f.batch_id = m.batch_id
WHERE f.updated_at <= m.prior_mark
GROUP BY f.batch_id, m.prior_mark
UNION ALL
SELECT 'sellers' AS table_name, f.batch_id, m.prior_mark, count(*) AS late_rows, min(f.updated_at) AS oldest_late
FROM sellers f JOIN (
  SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mark
  FROM (SELECT batch_id, max(updated_at) AS mx FROM sellers GROUP BY batch_id)
) m ON f.batch_id = m.batch_id
WHERE f.updated_at <= m.prior_mark
GROUP BY f.batch_id, m.prior_mark
UNION ALL
SELECT 'geolocation' AS table_name, f.batch_id, m.prior_mark, count(*) AS late_rows, min(f.updated_at) AS oldest_late
FROM geolocation f JOIN (
  SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mark
  FROM (SELECT batch_id, max(updated_at) AS mx FROM geolocation GROUP BY batch_id)
) m ON f.batch_id = m.batch_id
WHERE f.updated_at <= m.prior_mark
GROUP BY f.batch_id, m.prior_mark
UNION ALL
SELECT 'product_category_name_translation' AS table_name, f.batch_id, m.prior_mark, count(*) AS late_rows, min(f.updated_at) AS oldest_late
FROM product_category_name_translation f JOIN (
  SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mark
  FROM (SELECT batch_id, max(updated_at) AS mx FROM product_category_name_translation GROUP BY batch_id)
) m ON f.batch_id = m.batch_id
WHERE f.updated_at <= m.prior_mark
GROUP BY f.batch_id, m.prior_mark
