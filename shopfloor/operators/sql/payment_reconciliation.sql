WITH o AS (SELECT DISTINCT order_id, status FROM sales_orders),
     e AS (SELECT DISTINCT * FROM payment_feed),
     cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, payment_event_id DESC) AS n FROM e) WHERE n = 1),
     s AS (SELECT o.order_id, o.status, CASE WHEN cur.order_id IS NULL THEN 'Unpaid' ELSE cur.payment_status END AS payment_status
           FROM o LEFT JOIN cur ON o.order_id = cur.order_id),
     i AS (SELECT *, CASE WHEN status = 'Completed' AND (payment_status IS NULL OR payment_status <> 'Paid') THEN 'completed_unpaid'
                          WHEN status = 'Pending' AND payment_status = 'Paid' THEN 'paid_not_started'
                          WHEN status = 'Cancelled' AND payment_status = 'Paid' THEN 'paid_cancelled' END AS issue
           FROM s)
SELECT order_id, status, payment_status, issue FROM i WHERE issue IS NOT NULL
