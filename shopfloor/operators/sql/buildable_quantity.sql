WITH need AS (
       SELECT pc.product_id, pc.component_id, sum(pc.parts_counter) AS need
       FROM product_composition pc JOIN components c ON pc.component_id = c.component_id
       GROUP BY 1, 2),
     u AS (
       SELECT need.product_id, need.component_id,
              CAST(floor(greatest(coalesce(c.units_in_stock, 0), 0) / need.need) AS BIGINT) AS units
       FROM need JOIN components c ON need.component_id = c.component_id
       WHERE need.need > 0),
     best AS (
       SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY units, component_id) AS n FROM u)
       WHERE n = 1)
SELECT p.product_id, best.units AS max_buildable, best.component_id AS limiting_component_id
FROM products p LEFT JOIN best ON p.product_id = best.product_id
