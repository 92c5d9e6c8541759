WITH l AS (
  SELECT * FROM order_payments
  WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, payment_type DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST) = 1
)
SELECT order_id, CAST(payment_sequential AS BIGINT) AS payment_sequential, payment_type, payment_installments, payment_value, updated_at, batch_id FROM l
