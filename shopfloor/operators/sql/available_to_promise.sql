WITH o AS (SELECT DISTINCT order_id, status FROM sales_orders),
     d AS (SELECT DISTINCT * FROM order_details),
     sup AS (SELECT product_id, sum(batch_size) AS s FROM production_plan
             WHERE status IN ('Planned', 'In Production') AND batch_size > 0 GROUP BY product_id),
     dem AS (SELECT d.product_id, sum(d.quantity) AS q FROM d JOIN o ON d.order_id = o.order_id
             WHERE d.quantity > 0 AND o.status IN ('Pending', 'In Production') GROUP BY d.product_id)
SELECT p.product_id,
       CAST(coalesce(p.units_in_stock, 0) AS BIGINT) AS on_hand,
       CAST(coalesce(sup.s, 0) AS BIGINT) AS open_supply,
       CAST(coalesce(dem.q, 0) AS BIGINT) AS open_demand,
       CAST(coalesce(p.units_in_stock, 0) + coalesce(sup.s, 0) - coalesce(dem.q, 0) AS BIGINT) AS available
FROM products p LEFT JOIN sup ON p.product_id = sup.product_id LEFT JOIN dem ON p.product_id = dem.product_id
