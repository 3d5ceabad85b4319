WITH c AS (SELECT DISTINCT customer_id FROM customer_feed),
     o AS (SELECT DISTINCT order_id, customer_id, order_date, status FROM sales_orders),
     d AS (SELECT DISTINCT * FROM order_details),
     ko AS (SELECT o.order_id, o.customer_id, date_trunc('month', o.order_date) AS month
            FROM o JOIN c ON o.customer_id = c.customer_id
            WHERE o.order_date IS NOT NULL AND o.status IS NOT NULL AND o.status <> 'Cancelled'),
     v AS (SELECT order_id, sum(CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL
                                     THEN quantity * unit_price * (1 - coalesce(discount, 0)) END) AS net
           FROM d GROUP BY order_id),
     f AS (SELECT customer_id, min(month) AS cohort_month FROM ko GROUP BY customer_id)
SELECT CAST(f.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', f.cohort_month, ko.month) AS INTEGER) AS months_since,
       CAST(count(DISTINCT ko.customer_id) AS BIGINT) AS customers,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(round(sum(v.net), 2), 0) AS DECIMAL(18,2)) AS revenue
FROM ko JOIN f ON ko.customer_id = f.customer_id LEFT JOIN v ON ko.order_id = v.order_id
GROUP BY 1, 2
