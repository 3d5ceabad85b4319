SELECT DISTINCT 'components' AS table_name, 'positive:component_price' AS rule,
       coalesce(CAST(component_id AS VARCHAR), '') AS row_key
FROM components WHERE component_price <= 0
UNION
SELECT DISTINCT 'order_details', 'positive:quantity',
       coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '')
FROM order_details WHERE quantity <= 0
UNION
SELECT DISTINCT 'production_orders', 'positive:reserved_quantity',
       coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(plan_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '')
FROM production_orders WHERE reserved_quantity <= 0
