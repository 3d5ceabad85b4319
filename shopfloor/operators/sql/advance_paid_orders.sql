WITH o AS (SELECT DISTINCT order_id, status FROM sales_orders),
     e AS (SELECT DISTINCT * FROM payment_feed),
     r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, payment_event_id) AS n FROM e),
     paid AS (SELECT DISTINCT order_id FROM r WHERE n > 1 AND payment_status = 'Paid')
SELECT o.order_id, o.status AS status_before,
       CASE WHEN paid.order_id IS NOT NULL THEN 'In Production' ELSE o.status END AS status_after
FROM o LEFT JOIN paid ON o.order_id = paid.order_id
