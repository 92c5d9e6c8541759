SELECT i.seller_id,
  count(DISTINCT o.order_id) AS total_orders_sold,
  sum(i.price) AS total_revenue,
  CASE WHEN count(i.price) > 0 THEN CAST(sum(i.price) AS DOUBLE) / count(i.price) END AS avg_item_price
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered'
GROUP BY 1
ORDER BY total_revenue DESC NULLS LAST
