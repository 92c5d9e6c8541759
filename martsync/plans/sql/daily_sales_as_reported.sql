WITH o AS (SELECT *, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))::DATE AS day FROM shop_orders),
i AS (SELECT *, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))::DATE AS day FROM order_items),
days AS (SELECT day AS report_date FROM o UNION SELECT day FROM i),
known_orders AS (
  SELECT report_date, order_id, order_status, order_purchase_timestamp::DATE AS order_date FROM days JOIN o ON day <= report_date
  QUALIFY row_number() OVER (PARTITION BY report_date, order_id ORDER BY coalesce(updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10)) DESC, batch_id DESC, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST) = 1),
known_items AS (
  SELECT report_date, order_id, price, freight_value FROM days JOIN i ON day <= report_date
  QUALIFY row_number() OVER (PARTITION BY report_date, order_id, order_item_id ORDER BY coalesce(updated_at, TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10)) DESC, batch_id DESC, price DESC NULLS LAST, freight_value DESC NULLS LAST) = 1),
mart AS (
  SELECT order_date, report_date, count(DISTINCT order_id) AS orders, sum(price) AS revenue, sum(price + freight_value) AS gross
  FROM known_orders JOIN known_items USING (report_date, order_id) WHERE order_status = 'delivered' GROUP BY ALL),
dates AS (SELECT DISTINCT order_date FROM mart),
every AS (
  SELECT d.order_date, r.report_date, coalesce(orders, 0) AS orders, revenue, gross
  FROM dates d CROSS JOIN days r LEFT JOIN mart m ON m.order_date IS NOT DISTINCT FROM d.order_date AND m.report_date = r.report_date),
steps AS (
  SELECT *, lag(orders, 1, 0) OVER w AS orders_0, lag(revenue) OVER w AS revenue_0, lag(gross) OVER w AS gross_0
  FROM every WINDOW w AS (PARTITION BY order_date ORDER BY report_date))
SELECT order_date, report_date, orders::BIGINT AS total_orders, revenue::DECIMAL(20, 2) AS total_product_revenue, gross::DECIMAL(21, 2) AS total_gross_revenue
FROM steps
WHERE orders <> orders_0 OR revenue IS DISTINCT FROM revenue_0 OR gross IS DISTINCT FROM gross_0
