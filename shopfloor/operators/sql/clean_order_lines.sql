WITH d AS (SELECT DISTINCT * FROM order_details),
     k AS (SELECT order_id, product_id, count(*) AS n FROM d GROUP BY order_id, product_id)
SELECT d.order_id, d.product_id, d.quantity, d.unit_price, d.discount
FROM d JOIN k ON d.order_id = k.order_id AND d.product_id = k.product_id
WHERE k.n = 1
  AND d.order_id IN (SELECT order_id FROM sales_orders)
  AND d.product_id IN (SELECT product_id FROM products)
  AND d.quantity IS NOT NULL AND d.unit_price IS NOT NULL AND d.quantity > 0
  AND (d.discount IS NULL OR (d.discount >= 0 AND d.discount <= 1))
