WITH o AS (SELECT DISTINCT * FROM sales_orders),
     d AS (SELECT DISTINCT * FROM order_details),
     m AS (SELECT d.product_id,
                  (year(o.order_date) - 2023) * 12 + month(o.order_date) - 1 AS t,
                  sum(d.quantity) AS y
           FROM d JOIN o ON d.order_id = o.order_id
           WHERE d.quantity > 0 AND d.product_id IS NOT NULL AND o.order_date >= TIMESTAMP '2023-01-01' AND o.order_date < TIMESTAMP '2026-01-01'
             AND o.status IS NOT NULL AND o.status <> 'Cancelled'
           GROUP BY 1, 2),
     grid AS (SELECT p.product_id, t.t FROM (SELECT DISTINCT product_id FROM m) p, range(36) t(t)),
     full_series AS (SELECT grid.product_id, grid.t, coalesce(m.y, 0) AS y
                     FROM grid LEFT JOIN m ON grid.product_id = m.product_id AND grid.t = m.t),
     fit AS (SELECT product_id, regr_slope(y, t) AS b, regr_intercept(y, t) AS a FROM full_series GROUP BY 1)
SELECT product_id, CAST(DATE '2026-01-01' + INTERVAL (k) MONTH AS DATE) AS forecast_month,
       greatest(0.0, a + b * (36 + k)) AS forecast_units
FROM fit, range(3) h(k)
