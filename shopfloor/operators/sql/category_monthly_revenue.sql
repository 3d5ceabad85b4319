WITH o AS (SELECT DISTINCT * FROM sales_orders),
     d AS (SELECT DISTINCT * FROM order_details)
SELECT c.category_id, c.category_name,
       CAST(year(o.order_date) AS INTEGER) AS sales_year,
       CAST(month(o.order_date) AS INTEGER) AS sales_month,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(d.quantity) AS BIGINT) AS units,
       CAST(coalesce(round(sum(d.quantity * d.unit_price * (1 - coalesce(d.discount, 0))), 2), 0) AS DECIMAL(18,2)) AS revenue
FROM d
JOIN o ON d.order_id = o.order_id
JOIN products p ON d.product_id = p.product_id
JOIN categories c ON p.category_id = c.category_id
WHERE o.order_date IS NOT NULL AND o.status IS NOT NULL AND o.status <> 'Cancelled'
GROUP BY 1, 2, 3, 4
