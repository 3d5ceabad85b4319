WITH o AS (SELECT DISTINCT order_id, customer_id, status FROM sales_orders),
     d AS (SELECT DISTINCT * FROM order_details),
     e AS (SELECT DISTINCT * FROM payment_feed),
     cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, payment_event_id DESC) AS n FROM e) WHERE n = 1),
     t AS (SELECT order_id, sum(quantity * unit_price * (1 - coalesce(discount, 0))) AS net FROM d GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.status,
       CASE WHEN cur.order_id IS NULL THEN 'Unpaid' ELSE cur.payment_status END AS payment_status,
       cur.payment_method,
       CAST(coalesce(round(t.net, 2), 0) AS DECIMAL(18,2)) AS total_amount
FROM o LEFT JOIN cur ON o.order_id = cur.order_id LEFT JOIN t ON o.order_id = t.order_id
