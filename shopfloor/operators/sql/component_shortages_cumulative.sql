WITH ch AS (SELECT DISTINCT * FROM plan_changes),
     s AS (SELECT * FROM ch WHERE new_status = 'In Production' AND old_status IS NOT NULL
                              AND old_status <> 'In Production' AND batch_size IS NOT NULL),
     d AS (SELECT pc.component_id, sum(pc.parts_counter * s.batch_size) AS demand
           FROM s JOIN product_composition pc ON pc.product_id = s.product_id
           JOIN components c ON c.component_id = pc.component_id
           GROUP BY pc.component_id)
SELECT d.component_id, CAST(d.demand AS DECIMAL(38,2)) AS required, c.units_in_stock,
       CAST(c.units_in_stock - d.demand AS DECIMAL(38,2)) AS shortfall
FROM d JOIN components c ON c.component_id = d.component_id
WHERE c.units_in_stock - d.demand < 0
