WITH d AS (SELECT DISTINCT * FROM order_details),
     q AS (SELECT product_id, sum(quantity) AS ordered FROM d GROUP BY product_id)
SELECT p.product_id, p.units_in_stock AS units_before,
       CAST(p.units_in_stock - coalesce(q.ordered, 0) AS INTEGER) AS units_after
FROM products p LEFT JOIN q ON p.product_id = q.product_id
