WITH ch AS (SELECT DISTINCT * FROM plan_changes),
     cpl AS (SELECT * FROM ch WHERE new_status = 'Completed' AND (old_status IS NULL OR old_status <> 'Completed')),
     gate AS (SELECT NOT EXISTS (SELECT 1 FROM cpl WHERE batch_size IS NULL) AS ok),
     a AS (SELECT product_id, sum(batch_size) AS added FROM cpl GROUP BY product_id)
SELECT p.product_id, p.units_in_stock AS units_before,
       CAST(CASE WHEN gate.ok THEN p.units_in_stock + coalesce(a.added, 0) ELSE p.units_in_stock END AS INTEGER) AS units_after,
       gate.ok AS accepted
FROM products p LEFT JOIN a ON p.product_id = a.product_id, gate
