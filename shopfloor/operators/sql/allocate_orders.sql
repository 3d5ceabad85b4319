WITH o AS (SELECT DISTINCT * FROM sales_orders),
     d AS (SELECT DISTINCT * FROM order_details),
     l AS (SELECT d.*, o.order_date FROM d JOIN o ON d.order_id = o.order_id
           WHERE o.status = 'Pending' AND d.product_id IS NOT NULL AND d.quantity > 0),
     s AS (SELECT product_id, greatest(coalesce(units_in_stock, 0), 0) AS stock FROM products),
     r AS (SELECT l.*, coalesce(sum(quantity) OVER (
                    PARTITION BY product_id
                    ORDER BY order_date NULLS LAST, order_id, quantity NULLS FIRST, unit_price NULLS FIRST, discount NULLS FIRST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
           FROM l),
     a AS (SELECT r.*, least(r.quantity, greatest(0, coalesce(s.stock, 0) - r.earlier)) AS fs
           FROM r LEFT JOIN s ON r.product_id = s.product_id)
SELECT order_id, product_id, quantity,
       CAST(round(quantity * unit_price * (1 - coalesce(discount, 0)), 2) AS DECIMAL(18,2)) AS net_value,
       CAST(fs AS INTEGER) AS from_stock, CAST(quantity - fs AS INTEGER) AS to_produce
FROM a
