WITH cost AS (
       SELECT pc.product_id, sum(comp.component_price * pc.parts_counter) AS total
       FROM product_composition pc JOIN components comp ON pc.component_id = comp.component_id
       GROUP BY pc.product_id),
     unit AS (
       SELECT p.product_id, CAST(coalesce(round(cost.total, 2), 0) AS DECIMAL(10,2)) AS production_cost
       FROM products p LEFT JOIN cost ON cost.product_id = p.product_id)
SELECT pl.plan_id, pl.product_id, pl.status,
       CAST(CASE WHEN pl.status = 'Completed' THEN pl.batch_size * coalesce(unit.production_cost, 0) END
            AS DECIMAL(18,2)) AS actual_production_cost
FROM production_plan pl LEFT JOIN unit ON pl.product_id = unit.product_id
