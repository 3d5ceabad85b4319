WITH need AS (
       SELECT pc.product_id, pc.component_id, sum(pc.parts_counter) AS need
       FROM product_composition pc JOIN components c ON pc.component_id = c.component_id
       GROUP BY 1, 2),
     u AS (
       SELECT need.product_id, min(CAST(floor(greatest(coalesce(c.units_in_stock, 0), 0) / need.need) AS BIGINT)) AS max_buildable
       FROM need JOIN components c ON need.component_id = c.component_id
       WHERE need.need > 0 GROUP BY 1),
     req AS (
       SELECT pl.plan_id, pl.product_id, pl.start_date, pl.batch_size,
              CASE WHEN p.production_capacity > 0 AND pl.batch_size IS NOT NULL
                   THEN CAST(ceil(pl.batch_size / p.production_capacity) AS INTEGER) END AS days
       FROM production_plan pl LEFT JOIN products p ON pl.product_id = p.product_id
       WHERE pl.status = 'Planned'),
     wd AS (SELECT DISTINCT calendar_date FROM production_calendar WHERE is_work_day),
     ranked AS (
       SELECT req.plan_id, wd.calendar_date,
              row_number() OVER (PARTITION BY req.plan_id ORDER BY wd.calendar_date) AS n
       FROM req JOIN wd ON wd.calendar_date > req.start_date),
     hit AS (SELECT ranked.plan_id, ranked.calendar_date
             FROM ranked JOIN req ON ranked.plan_id = req.plan_id AND ranked.n = req.days)
SELECT req.plan_id, req.product_id, req.start_date,
       CAST(coalesce(hit.calendar_date, req.start_date + req.days) AS DATE) AS out_date,
       req.batch_size, 'Planned' AS status,
       CASE WHEN req.batch_size IS NULL THEN NULL
            ELSE u.max_buildable IS NULL OR req.batch_size <= u.max_buildable END AS feasible
FROM req LEFT JOIN hit ON req.plan_id = hit.plan_id LEFT JOIN u ON req.product_id = u.product_id
