SELECT order_id, customer_id, order_status, date_trunc('second', order_purchase_timestamp) AS order_purchase_timestamp, date_trunc('second', order_approved_at) AS order_approved_at, date_trunc('second', order_delivered_carrier_date) AS order_delivered_carrier_date, date_trunc('second', order_delivered_customer_date) AS order_delivered_customer_date, date_trunc('second', order_estimated_delivery_date) AS order_estimated_delivery_date, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM shop_orders
WHERE order_id IS NOT NULL AND batch_id IS NOT NULL
