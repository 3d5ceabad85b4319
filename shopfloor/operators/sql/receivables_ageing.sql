WITH m AS (SELECT last_day(CAST(d AS DATE)) AS month_end FROM generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(d)),
     t AS (SELECT order_id, round(sum(quantity * unit_price * (1 - coalesce(discount, 0))), 2) AS net
           FROM (SELECT DISTINCT * FROM order_details) GROUP BY order_id),
     o AS (SELECT DISTINCT order_id, CAST(order_date AS DATE) AS day FROM sales_orders
           WHERE order_date IS NOT NULL AND status IS DISTINCT FROM 'Cancelled'),
     r AS (SELECT DISTINCT * FROM payment_receipts),
     b AS (SELECT month_end, o.order_id, month_end - day AS age, coalesce(any_value(net), 0) - coalesce(sum(r.amount), 0) AS debt
           FROM m JOIN o ON day <= month_end LEFT JOIN t ON t.order_id = o.order_id
           LEFT JOIN r ON r.order_id = o.order_id AND booked_on <= month_end
           GROUP BY month_end, o.order_id, day)
SELECT month_end, CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE 'over 90' END AS age_band,
       count(*) AS orders, CAST(sum(debt) AS DECIMAL(18,2)) AS outstanding
FROM b WHERE debt > 0 GROUP BY ALL
