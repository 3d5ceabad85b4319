WITH c AS (WITH cost AS (
  SELECT pc.product_id, sum(comp.component_price * pc.parts_counter) AS total
  FROM product_composition pc JOIN components comp ON pc.component_id = comp.component_id
  GROUP BY pc.product_id)
SELECT p.product_id, CAST(coalesce(round(cost.total, 2), 0) AS DECIMAL(10,2)) AS production_cost
FROM products p LEFT JOIN cost ON cost.product_id = p.product_id),
     f AS (SELECT DISTINCT plan_id FROM plan_changes WHERE new_status = 'Completed' AND old_status IS DISTINCT FROM 'Completed')
SELECT p.plan_id, p.product_id,
       CAST(coalesce(actual_production_cost, batch_size * coalesce(production_cost, 0)) AS DECIMAL(18,2)) AS actual_production_cost,
       actual_production_cost IS NULL AND batch_size IS NOT NULL AS newly_recorded
FROM production_plan p LEFT JOIN c ON c.product_id = p.product_id
WHERE p.status = 'Completed' OR p.plan_id IN (SELECT plan_id FROM f)
