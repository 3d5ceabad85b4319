SELECT DISTINCT 'production_orders' AS table_name, 'reservation_line' AS rule, po.order_id, po.plan_id, po.product_id
FROM production_orders po
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.order_id = po.order_id AND d.product_id = po.product_id)
