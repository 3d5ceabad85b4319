WITH c AS (SELECT DISTINCT customer_id FROM customer_feed),
     o AS (SELECT DISTINCT * FROM sales_orders),
     d AS (SELECT DISTINCT * FROM order_details),
     v AS (SELECT o.customer_id, sum(d.quantity * d.unit_price * (1 - coalesce(d.discount, 0))) AS total
           FROM o JOIN d ON o.order_id = d.order_id
           WHERE o.status = 'Completed'
           GROUP BY o.customer_id)
SELECT c.customer_id, CAST(coalesce(round(v.total, 2), 0) AS DECIMAL(18,2)) AS customer_value
FROM c LEFT JOIN v ON c.customer_id = v.customer_id
