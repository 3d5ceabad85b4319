WITH po AS (SELECT DISTINCT order_id, plan_id, product_id FROM production_orders),
     o AS (SELECT DISTINCT order_id, required_date FROM sales_orders)
SELECT po.order_id, po.product_id, po.plan_id, pl.out_date, o.required_date,
       CAST(date_diff('day', CAST(o.required_date AS DATE), pl.out_date) AS INTEGER) AS days_late
FROM po JOIN production_plan pl ON po.plan_id = pl.plan_id
JOIN o ON po.order_id = o.order_id
WHERE pl.out_date IS NOT NULL AND o.required_date IS NOT NULL
  AND date_diff('day', CAST(o.required_date AS DATE), pl.out_date) > 0
