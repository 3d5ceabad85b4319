WITH o AS (SELECT DISTINCT * FROM sales_orders),
     d AS (SELECT DISTINCT * FROM order_details),
     c AS (SELECT DISTINCT * FROM customer_feed)
SELECT o.order_id, o.order_date, cat.category_name, p.product_name, d.quantity, d.unit_price,
       CAST(d.quantity * d.unit_price * (1 - d.discount) AS DECIMAL(26,4)) AS total_row_value,
       c.customer_type
FROM d
JOIN o ON d.order_id = o.order_id
JOIN products p ON d.product_id = p.product_id
JOIN categories cat ON p.category_id = cat.category_id
JOIN c ON o.customer_id = c.customer_id
