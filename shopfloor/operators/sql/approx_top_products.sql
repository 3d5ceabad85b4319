WITH o AS (SELECT DISTINCT * FROM sales_orders),
     d AS (SELECT DISTINCT * FROM order_details),
     u AS (SELECT CAST(year(o.order_date) AS INTEGER) AS sales_year, CAST(month(o.order_date) AS INTEGER) AS sales_month,
                  d.product_id, sum(d.quantity) AS units
           FROM d JOIN o ON d.order_id = o.order_id
           WHERE d.product_id IS NOT NULL AND d.quantity > 0 AND o.order_date IS NOT NULL
             AND o.status IS NOT NULL AND o.status <> 'Cancelled'
           GROUP BY 1, 2, 3),
     t AS (SELECT sales_year, sales_month, sum(units) AS total FROM u GROUP BY 1, 2)
SELECT u.sales_year, u.sales_month, u.product_id, CAST(u.units AS DOUBLE) AS approx_units
FROM u JOIN t ON u.sales_year = t.sales_year AND u.sales_month = t.sales_month
WHERE u.units > 0.01 * t.total
