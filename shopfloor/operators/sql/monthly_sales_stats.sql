WITH o AS (SELECT DISTINCT * FROM sales_orders),
     d AS (SELECT DISTINCT * FROM order_details)
SELECT CAST(year(o.order_date) AS INTEGER) AS sales_year,
       CAST(month(o.order_date) AS INTEGER) AS sales_month,
       monthname(o.order_date) AS month_name,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
       CAST(sum(d.quantity) AS BIGINT) AS total_products_sold,
       CAST(round(sum(d.quantity * d.unit_price * (1 - d.discount)), 2) AS DECIMAL(18,2)) AS total_revenue
FROM o JOIN d ON o.order_id = d.order_id
WHERE o.status IS NOT NULL AND o.status <> 'Cancelled'
GROUP BY 1, 2, 3
