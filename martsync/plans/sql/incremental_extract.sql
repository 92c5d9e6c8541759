SELECT * FROM shop_orders
WHERE updated_at > TIMESTAMP '2025-06-01 00:00:00' AND updated_at <= TIMESTAMP '2025-06-02 00:00:00'
