WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM sales_orders WHERE order_date IS NOT NULL)
SELECT date_trunc('hour', order_date) AS window_start,
       date_trunc('hour', order_date) + INTERVAL 1 HOUR AS window_end,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM o GROUP BY 1, 2
