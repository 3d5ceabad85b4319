WITH cost AS (
       SELECT pc.product_id, sum(comp.component_price * pc.parts_counter) AS total
       FROM product_composition pc JOIN components comp ON pc.component_id = comp.component_id
       GROUP BY pc.product_id),
     unit AS (SELECT p.product_id, CAST(coalesce(round(cost.total, 2), 0) AS DECIMAL(10,2)) AS production_cost
              FROM products p LEFT JOIN cost ON cost.product_id = p.product_id)
SELECT 'components' AS kind, CAST(NULL AS BIGINT) AS category_id, CAST(count(*) AS BIGINT) AS items,
       CAST(coalesce(sum(units_in_stock * component_price), 0) AS DECIMAL(38,2)) AS stock_value
FROM components WHERE units_in_stock > 0
UNION ALL
SELECT 'products', p.category_id, CAST(count(*) AS BIGINT),
       CAST(coalesce(sum(p.units_in_stock * unit.production_cost), 0) AS DECIMAL(38,2))
FROM products p JOIN unit ON p.product_id = unit.product_id
WHERE p.units_in_stock > 0
GROUP BY p.category_id
