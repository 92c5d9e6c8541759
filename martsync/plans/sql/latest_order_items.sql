WITH l AS (
  SELECT * FROM order_items
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST) = 1
)
SELECT order_id, CAST(order_item_id AS BIGINT) AS order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, updated_at, batch_id FROM l
