WITH o AS (SELECT DISTINCT * FROM sales_orders),
     d AS (SELECT DISTINCT * FROM order_details),
     l AS (SELECT d.*, o.order_date FROM d JOIN o ON d.order_id = o.order_id
           WHERE o.status = 'Pending' AND d.product_id IS NOT NULL AND d.quantity > 0),
     s AS (SELECT product_id, greatest(coalesce(units_in_stock, 0), 0) AS stock FROM products),
     w AS (SELECT l.*, coalesce(sum(quantity) OVER (
                    PARTITION BY product_id
                    ORDER BY order_date NULLS LAST, order_id, quantity NULLS FIRST, unit_price NULLS FIRST, discount NULLS FIRST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
           FROM l),
     a AS (SELECT w.product_id, w.quantity - least(w.quantity, greatest(0, coalesce(s.stock, 0) - w.earlier)) AS to_produce
           FROM w LEFT JOIN s ON w.product_id = s.product_id),
     dem AS (SELECT pc.component_id, sum(a.to_produce * pc.parts_counter) AS demand
             FROM a JOIN product_composition pc ON a.product_id = pc.product_id
             JOIN components c ON pc.component_id = c.component_id
             WHERE a.to_produce > 0 GROUP BY pc.component_id)
SELECT dem.component_id, CAST(dem.demand AS DECIMAL(38,2)) AS demand,
       CAST(coalesce(c.units_in_stock, 0) - c.reserved_quantity AS INTEGER) AS free,
       CAST(greatest(0, dem.demand - (coalesce(c.units_in_stock, 0) - c.reserved_quantity)) AS DECIMAL(38,2)) AS net_requirement
FROM dem JOIN components c ON dem.component_id = c.component_id
WHERE dem.demand > 0
