SELECT product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM products
WHERE product_id IS NOT NULL AND batch_id IS NOT NULL
