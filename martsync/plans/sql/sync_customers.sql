SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM customers
WHERE customer_id IS NOT NULL AND batch_id IS NOT NULL
