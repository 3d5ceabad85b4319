WITH b AS (
       SELECT pl.product_id, pl.start_date, pl.out_date, pl.batch_size,
              date_diff('day', pl.start_date, pl.out_date) + 1 AS span
       FROM production_plan pl
       WHERE pl.status IN ('Planned', 'In Production') AND pl.start_date IS NOT NULL AND pl.out_date IS NOT NULL
         AND pl.out_date >= pl.start_date AND pl.batch_size > 0
         AND pl.product_id IN (SELECT product_id FROM products)),
     x AS (SELECT product_id, CAST(unnest(generate_series(start_date, out_date, INTERVAL 1 DAY)) AS DATE) AS day,
                  CAST(batch_size AS DOUBLE) / span AS units
           FROM b),
     g AS (SELECT product_id, day, count(*) AS active_batches, sum(units) AS planned_units FROM x GROUP BY 1, 2)
SELECT g.product_id, g.day, CAST(g.active_batches AS BIGINT) AS active_batches, g.planned_units,
       g.planned_units / CAST(nullif(p.production_capacity, 0) AS DOUBLE) AS utilisation
FROM g JOIN products p ON g.product_id = p.product_id
