WITH p AS (SELECT DISTINCT * FROM purchase_orders
           WHERE supplier_id IS NOT NULL AND component_id IS NOT NULL AND status IS DISTINCT FROM 'Cancelled'),
     d AS (SELECT DISTINCT * FROM component_deliveries WHERE quantity > 0 AND delivered_at IS NOT NULL),
     t AS (SELECT p.purchase_order_id,
                  CAST(min(d.delivered_at) AS DATE) AS filled_on
           FROM p JOIN d ON d.purchase_order_id = p.purchase_order_id
           WHERE p.quantity > 0 AND p.ordered_at IS NOT NULL
             AND p.quantity <= (SELECT sum(e.quantity) FROM d e
                                WHERE e.purchase_order_id = p.purchase_order_id AND e.delivered_at <= d.delivered_at)
           GROUP BY p.purchase_order_id),
     f AS (SELECT p.*, t.filled_on, t.filled_on - CAST(p.ordered_at AS DATE) AS lead_days
           FROM p LEFT JOIN t ON t.purchase_order_id = p.purchase_order_id)
SELECT supplier_id, component_id, count(*) AS purchases, count(filled_on) AS filled,
       count(*) FILTER (WHERE filled_on > promised_date) AS late,
       avg(lead_days) AS avg_lead_days, CAST(quantile_disc(lead_days, 0.9) AS INTEGER) AS lead_days_p90
FROM f GROUP BY ALL
