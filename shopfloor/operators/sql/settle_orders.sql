WITH r AS (SELECT order_id, sum(amount) AS received FROM (SELECT DISTINCT * FROM payment_receipts) GROUP BY order_id),
     e AS (SELECT order_id, arg_max(coalesce(payment_status, '?'), (changed_at, payment_event_id)) AS s
           FROM payment_feed GROUP BY order_id),
     t AS (SELECT order_id, round(sum(quantity * unit_price * (1 - coalesce(discount, 0))), 2) AS net
           FROM (SELECT DISTINCT * FROM order_details) GROUP BY order_id),
     b AS (SELECT o.order_id, CASE WHEN e.order_id IS NULL THEN 'Unpaid' ELSE nullif(e.s, '?') END AS payment_status,
                  CAST(coalesce(net, 0) AS DECIMAL(18,2)) AS total_amount,
                  CAST(coalesce(received, 0) AS DECIMAL(18,2)) AS received_amount,
                  CAST(CASE WHEN status = 'Cancelled' THEN 0 ELSE coalesce(net, 0) END - coalesce(received, 0) AS DECIMAL(18,2)) AS balance
           FROM (SELECT DISTINCT order_id, status FROM sales_orders) o
           LEFT JOIN e ON e.order_id = o.order_id LEFT JOIN t ON t.order_id = o.order_id LEFT JOIN r ON r.order_id = o.order_id)
SELECT *, CASE WHEN balance = 0 THEN 'settled' WHEN balance < 0 THEN 'overpaid'
               WHEN received_amount > 0 THEN 'partly paid' ELSE 'unpaid' END AS settlement
FROM b
