WITH l_shop_orders AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) = 1
),
l_order_items AS (
  SELECT * FROM order_items
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST) = 1
),
l_order_payments AS (
  SELECT * FROM order_payments
  WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, payment_type DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST) = 1
),
l_order_reviews AS (
  SELECT * FROM order_reviews
  WHERE order_id IS NOT NULL AND review_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, review_id
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST) = 1
),
l_customers AS (
  SELECT * FROM customers
  WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) = 1
),
l_products AS (
  SELECT * FROM products
  WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, product_category_name DESC NULLS LAST, product_name_lenght DESC NULLS LAST, product_description_lenght DESC NULLS LAST, product_photos_qty DESC NULLS LAST, product_weight_g DESC NULLS LAST, product_length_cm DESC NULLS LAST, product_height_cm DESC NULLS LAST, product_width_cm DESC NULLS LAST) = 1
),
l_sellers AS (
  SELECT * FROM sellers
  WHERE seller_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seller_id
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST, seller_state DESC NULLS LAST) = 1
),
l_product_category_name_translation AS (
  SELECT * FROM product_category_name_translation
  WHERE product_category_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_category_name
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, product_category_name_english DESC NULLS LAST) = 1
)
SELECT 'order_items.order_id' AS reference, count(*) AS child_rows,
  count(*) FILTER (WHERE c.order_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l_shop_orders x WHERE x.order_id = c.order_id)) AS orphan_rows
FROM l_order_items c
UNION ALL
SELECT 'order_items.product_id' AS reference, count(*) AS child_rows,
  count(*) FILTER (WHERE c.product_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l_products x WHERE x.product_id = c.product_id)) AS orphan_rows
FROM l_order_items c
UNION ALL
SELECT 'order_items.seller_id' AS reference, count(*) AS child_rows,
  count(*) FILTER (WHERE c.seller_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE c.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l_sellers x WHERE x.seller_id = c.seller_id)) AS orphan_rows
FROM l_order_items c
UNION ALL
SELECT 'shop_orders.customer_id' AS reference, count(*) AS child_rows,
  count(*) FILTER (WHERE c.customer_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l_customers x WHERE x.customer_id = c.customer_id)) AS orphan_rows
FROM l_shop_orders c
UNION ALL
SELECT 'order_payments.order_id' AS reference, count(*) AS child_rows,
  count(*) FILTER (WHERE c.order_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l_shop_orders x WHERE x.order_id = c.order_id)) AS orphan_rows
FROM l_order_payments c
UNION ALL
SELECT 'order_reviews.order_id' AS reference, count(*) AS child_rows,
  count(*) FILTER (WHERE c.order_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l_shop_orders x WHERE x.order_id = c.order_id)) AS orphan_rows
FROM l_order_reviews c
UNION ALL
SELECT 'products.product_category_name' AS reference, count(*) AS child_rows,
  count(*) FILTER (WHERE c.product_category_name IS NULL) AS null_refs,
  count(*) FILTER (WHERE c.product_category_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l_product_category_name_translation x WHERE x.product_category_name = c.product_category_name)) AS orphan_rows
FROM l_products c
