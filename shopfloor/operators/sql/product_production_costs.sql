WITH cost AS (
  SELECT pc.product_id, sum(comp.component_price * pc.parts_counter) AS total
  FROM product_composition pc JOIN components comp ON pc.component_id = comp.component_id
  GROUP BY pc.product_id)
SELECT p.product_id, p.product_name, c.category_name,
       CAST(cost.total AS DECIMAL(38,4)) AS total_material_cost,
       p.unit_price AS selling_price,
       CAST(p.unit_price - cost.total AS DECIMAL(38,4)) AS estimated_margin
FROM products p
JOIN categories c ON p.category_id = c.category_id
JOIN cost ON cost.product_id = p.product_id
