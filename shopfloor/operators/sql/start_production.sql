WITH ch AS (SELECT DISTINCT * FROM plan_changes),
     s AS (SELECT * FROM ch WHERE new_status = 'In Production' AND old_status IS NOT NULL AND old_status <> 'In Production'),
     d AS (SELECT pc.component_id, sum(pc.parts_counter * s.batch_size) AS demand
           FROM s JOIN product_composition pc ON pc.product_id = s.product_id
           JOIN components c ON c.component_id = pc.component_id
           WHERE s.batch_size IS NOT NULL
           GROUP BY pc.component_id),
     gate AS (SELECT NOT (EXISTS (SELECT 1 FROM s WHERE batch_size IS NULL)
                          OR EXISTS (SELECT 1 FROM d JOIN components c ON c.component_id = d.component_id
                                     WHERE c.units_in_stock - d.demand < 0)) AS ok)
SELECT c.component_id, c.units_in_stock AS units_before,
       CAST(CASE WHEN gate.ok AND d.demand IS NOT NULL THEN trunc(c.units_in_stock - d.demand)
                 ELSE c.units_in_stock END AS INTEGER) AS units_after,
       gate.ok AS accepted
FROM components c LEFT JOIN d ON c.component_id = d.component_id, gate
