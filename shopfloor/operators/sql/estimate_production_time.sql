SELECT pl.plan_id, pl.product_id, pl.batch_size,
       CAST(CASE WHEN p.production_capacity IS NULL OR p.production_capacity = 0 THEN 0
                 WHEN pl.batch_size IS NULL THEN NULL
                 ELSE sign(pl.batch_size) * sign(p.production_capacity)
                      * ((2 * 10 * abs(pl.batch_size) + abs(p.production_capacity)) // (2 * abs(p.production_capacity))) / 10
            END AS DECIMAL(10,1)) AS estimated_time
FROM production_plan pl LEFT JOIN products p ON pl.product_id = p.product_id
