SELECT order_id, CAST(order_item_id AS BIGINT) AS order_item_id, product_id, seller_id, date_trunc('second', shipping_limit_date) AS shipping_limit_date, price, freight_value, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM order_items
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND batch_id IS NOT NULL
