WITH o AS (SELECT DISTINCT order_id, status FROM sales_orders),
     d AS (SELECT DISTINCT * FROM order_details),
     cost AS (
       SELECT pc.product_id, sum(comp.component_price * pc.parts_counter) AS total
       FROM product_composition pc JOIN components comp ON pc.component_id = comp.component_id
       GROUP BY pc.product_id),
     unit AS (SELECT p.product_id, CAST(coalesce(round(cost.total, 2), 0) AS DECIMAL(10,2)) AS production_cost
              FROM products p LEFT JOIN cost ON cost.product_id = p.product_id),
     r AS (SELECT d.product_id, sum(d.quantity) AS units,
                  round(sum(d.quantity * d.unit_price * (1 - coalesce(d.discount, 0))), 2) AS revenue
           FROM d JOIN o ON d.order_id = o.order_id
           WHERE o.status = 'Completed' AND d.quantity > 0 AND d.unit_price IS NOT NULL
           GROUP BY d.product_id)
SELECT r.product_id, CAST(r.units AS BIGINT) AS units, CAST(r.revenue AS DECIMAL(38,2)) AS revenue,
       CAST(r.units * unit.production_cost AS DECIMAL(38,2)) AS material_cost,
       CAST(r.revenue - r.units * unit.production_cost AS DECIMAL(38,2)) AS margin
FROM r JOIN unit ON r.product_id = unit.product_id
