SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM sellers
WHERE seller_id IS NOT NULL AND batch_id IS NOT NULL
