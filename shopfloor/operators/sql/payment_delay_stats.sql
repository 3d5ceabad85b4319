WITH o AS (SELECT DISTINCT order_id, order_date FROM sales_orders WHERE order_date IS NOT NULL),
     p AS (SELECT order_id, min(changed_at) AS paid_at FROM payment_feed WHERE payment_status = 'Paid' GROUP BY order_id),
     d AS (SELECT o.order_date, date_diff('microsecond', o.order_date, p.paid_at) / 3600000000.0 AS h
           FROM o JOIN p ON o.order_id = p.order_id)
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(count(*) AS BIGINT) AS paid_orders, avg(h) AS avg_delay_hours, max(h) AS max_delay_hours
FROM d GROUP BY 1, 2
