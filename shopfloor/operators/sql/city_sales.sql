WITH c AS (SELECT DISTINCT * FROM customer_feed),
     o AS (SELECT DISTINCT * FROM sales_orders),
     d AS (SELECT DISTINCT * FROM order_details),
     co AS (SELECT o.order_id, c.customer_id, c.city, c.customer_type
            FROM o JOIN c ON o.customer_id = c.customer_id
            WHERE o.status = 'Completed')
SELECT co.city, co.customer_type,
       CAST(count(DISTINCT co.customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT co.order_id) AS BIGINT) AS orders,
       CAST(coalesce(round(sum(d.quantity * d.unit_price * (1 - coalesce(d.discount, 0))), 2), 0) AS DECIMAL(18,2)) AS revenue
FROM co LEFT JOIN d ON co.order_id = d.order_id
GROUP BY 1, 2
