SELECT order_id, CAST(payment_sequential AS BIGINT) AS payment_sequential, payment_type, payment_installments, payment_value, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM order_payments
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL AND batch_id IS NOT NULL
