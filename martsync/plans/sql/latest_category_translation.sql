WITH l AS (
  SELECT * FROM product_category_name_translation
  WHERE product_category_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_category_name
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, product_category_name_english DESC NULLS LAST) = 1
)
SELECT product_category_name, product_category_name_english, updated_at, batch_id FROM l
