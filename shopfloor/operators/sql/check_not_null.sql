SELECT DISTINCT 'categories' AS table_name, 'not_null:category_id' AS rule, coalesce(CAST(category_id AS VARCHAR), '') AS row_key FROM categories WHERE category_id IS NULL
UNION
SELECT DISTINCT 'categories' AS table_name, 'not_null:category_name' AS rule, coalesce(CAST(category_id AS VARCHAR), '') AS row_key FROM categories WHERE category_name IS NULL
UNION
SELECT DISTINCT 'components' AS table_name, 'not_null:component_id' AS rule, coalesce(CAST(component_id AS VARCHAR), '') AS row_key FROM components WHERE component_id IS NULL
UNION
SELECT DISTINCT 'components' AS table_name, 'not_null:component_name' AS rule, coalesce(CAST(component_id AS VARCHAR), '') AS row_key FROM components WHERE component_name IS NULL
UNION
SELECT DISTINCT 'components' AS table_name, 'not_null:reserved_quantity' AS rule, coalesce(CAST(component_id AS VARCHAR), '') AS row_key FROM components WHERE reserved_quantity IS NULL
UNION
SELECT DISTINCT 'components' AS table_name, 'not_null:component_price' AS rule, coalesce(CAST(component_id AS VARCHAR), '') AS row_key FROM components WHERE component_price IS NULL
UNION
SELECT DISTINCT 'products' AS table_name, 'not_null:product_id' AS rule, coalesce(CAST(product_id AS VARCHAR), '') AS row_key FROM products WHERE product_id IS NULL
UNION
SELECT DISTINCT 'products' AS table_name, 'not_null:product_name' AS rule, coalesce(CAST(product_id AS VARCHAR), '') AS row_key FROM products WHERE product_name IS NULL
UNION
SELECT DISTINCT 'products' AS table_name, 'not_null:unit_price' AS rule, coalesce(CAST(product_id AS VARCHAR), '') AS row_key FROM products WHERE unit_price IS NULL
UNION
SELECT DISTINCT 'products' AS table_name, 'not_null:production_capacity' AS rule, coalesce(CAST(product_id AS VARCHAR), '') AS row_key FROM products WHERE production_capacity IS NULL
UNION
SELECT DISTINCT 'products' AS table_name, 'not_null:discontinued' AS rule, coalesce(CAST(product_id AS VARCHAR), '') AS row_key FROM products WHERE discontinued IS NULL
UNION
SELECT DISTINCT 'product_composition' AS table_name, 'not_null:composition_id' AS rule, coalesce(CAST(composition_id AS VARCHAR), '') AS row_key FROM product_composition WHERE composition_id IS NULL
UNION
SELECT DISTINCT 'product_composition' AS table_name, 'not_null:parts_counter' AS rule, coalesce(CAST(composition_id AS VARCHAR), '') AS row_key FROM product_composition WHERE parts_counter IS NULL
UNION
SELECT DISTINCT 'customer_feed' AS table_name, 'not_null:customer_id' AS rule, coalesce(CAST(customer_id AS VARCHAR), '') AS row_key FROM customer_feed WHERE customer_id IS NULL
UNION
SELECT DISTINCT 'customer_feed' AS table_name, 'not_null:customer_type' AS rule, coalesce(CAST(customer_id AS VARCHAR), '') AS row_key FROM customer_feed WHERE customer_type IS NULL
UNION
SELECT DISTINCT 'sales_orders' AS table_name, 'not_null:order_id' AS rule, coalesce(CAST(order_id AS VARCHAR), '') AS row_key FROM sales_orders WHERE order_id IS NULL
UNION
SELECT DISTINCT 'order_details' AS table_name, 'not_null:order_id' AS rule, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') AS row_key FROM order_details WHERE order_id IS NULL
UNION
SELECT DISTINCT 'order_details' AS table_name, 'not_null:product_id' AS rule, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') AS row_key FROM order_details WHERE product_id IS NULL
UNION
SELECT DISTINCT 'order_details' AS table_name, 'not_null:quantity' AS rule, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') AS row_key FROM order_details WHERE quantity IS NULL
UNION
SELECT DISTINCT 'order_details' AS table_name, 'not_null:unit_price' AS rule, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') AS row_key FROM order_details WHERE unit_price IS NULL
UNION
SELECT DISTINCT 'production_plan' AS table_name, 'not_null:plan_id' AS rule, coalesce(CAST(plan_id AS VARCHAR), '') AS row_key FROM production_plan WHERE plan_id IS NULL
UNION
SELECT DISTINCT 'production_orders' AS table_name, 'not_null:order_id' AS rule, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(plan_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') AS row_key FROM production_orders WHERE order_id IS NULL
UNION
SELECT DISTINCT 'production_orders' AS table_name, 'not_null:plan_id' AS rule, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(plan_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') AS row_key FROM production_orders WHERE plan_id IS NULL
UNION
SELECT DISTINCT 'production_orders' AS table_name, 'not_null:product_id' AS rule, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(plan_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') AS row_key FROM production_orders WHERE product_id IS NULL
UNION
SELECT DISTINCT 'production_orders' AS table_name, 'not_null:reserved_quantity' AS rule, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(plan_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') AS row_key FROM production_orders WHERE reserved_quantity IS NULL
UNION
SELECT DISTINCT 'plan_changes' AS table_name, 'not_null:change_id' AS rule, coalesce(CAST(change_id AS VARCHAR), '') AS row_key FROM plan_changes WHERE change_id IS NULL
UNION
SELECT DISTINCT 'payment_feed' AS table_name, 'not_null:payment_event_id' AS rule, coalesce(CAST(payment_event_id AS VARCHAR), '') AS row_key FROM payment_feed WHERE payment_event_id IS NULL
