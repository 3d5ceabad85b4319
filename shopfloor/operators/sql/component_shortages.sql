WITH ch AS (SELECT DISTINCT * FROM plan_changes),
     s AS (SELECT * FROM ch WHERE new_status = 'In Production' AND old_status IS NOT NULL AND old_status <> 'In Production')
SELECT s.change_id, s.plan_id, pc.composition_id, pc.component_id,
       CAST(pc.parts_counter * s.batch_size AS DECIMAL(21,2)) AS required,
       c.units_in_stock,
       CAST(c.units_in_stock - pc.parts_counter * s.batch_size AS DECIMAL(22,2)) AS shortfall
FROM s
JOIN product_composition pc ON pc.product_id = s.product_id
JOIN components c ON c.component_id = pc.component_id
WHERE c.units_in_stock - pc.parts_counter * s.batch_size < 0
