SELECT product_category_name, product_category_name_english, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM product_category_name_translation
WHERE product_category_name IS NOT NULL AND batch_id IS NOT NULL
