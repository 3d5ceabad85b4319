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
     a AS (SELECT w.*, w.quantity - least(w.quantity, greatest(0, coalesce(s.stock, 0) - w.earlier)) AS to_produce
           FROM w LEFT JOIN s ON w.product_id = s.product_id),
     dem AS (SELECT order_id, product_id,
                    sum(to_produce) OVER (PARTITION BY product_id
                      ORDER BY order_date NULLS LAST, order_id, quantity NULLS FIRST, unit_price NULLS FIRST, discount NULLS FIRST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d_end,
                    to_produce
             FROM a WHERE to_produce > 0),
     po AS (SELECT plan_id, sum(reserved_quantity) AS r FROM (SELECT DISTINCT * FROM production_orders)
            WHERE reserved_quantity > 0 GROUP BY plan_id),
     pl AS (SELECT pl.plan_id, pl.product_id, pl.out_date,
                   greatest(pl.batch_size - coalesce(po.r, 0), 0) AS free
            FROM production_plan pl LEFT JOIN po ON pl.plan_id = po.plan_id
            WHERE pl.status IN ('Planned', 'In Production') AND pl.batch_size > 0
              AND pl.product_id IN (SELECT product_id FROM products)),
     sup AS (SELECT plan_id, product_id, free,
                    sum(free) OVER (PARTITION BY product_id ORDER BY out_date NULLS LAST, plan_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s_end
             FROM pl WHERE free > 0)
SELECT dem.order_id, dem.product_id, sup.plan_id,
       CAST(least(dem.d_end, sup.s_end) - greatest(dem.d_end - dem.to_produce, sup.s_end - sup.free) AS INTEGER) AS reserved_quantity,
       TIMESTAMP '2026-01-01 00:00:00' AS reservation_date
FROM dem JOIN sup ON dem.product_id = sup.product_id
WHERE least(dem.d_end, sup.s_end) - greatest(dem.d_end - dem.to_produce, sup.s_end - sup.free) > 0
