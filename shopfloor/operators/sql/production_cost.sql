WITH cost AS (
  SELECT pc.product_id, sum(comp.component_price * pc.parts_counter) AS total
  FROM product_composition pc JOIN components comp ON pc.component_id = comp.component_id
  GROUP BY pc.product_id)
SELECT p.product_id, CAST(coalesce(round(cost.total, 2), 0) AS DECIMAL(10,2)) AS production_cost
FROM products p LEFT JOIN cost ON cost.product_id = p.product_id
