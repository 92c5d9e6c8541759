WITH l AS (
  SELECT * FROM sellers
  WHERE seller_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seller_id
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST, seller_state DESC NULLS LAST) = 1
)
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, updated_at, batch_id FROM l
