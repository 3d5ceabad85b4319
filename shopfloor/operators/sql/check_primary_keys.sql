SELECT 'categories' AS table_name, 'duplicate_key' AS rule, coalesce(CAST(category_id AS VARCHAR), '') AS row_key FROM (SELECT DISTINCT * FROM categories) GROUP BY category_id HAVING count(*) > 1
UNION
SELECT DISTINCT 'categories', 'null_key', coalesce(CAST(category_id AS VARCHAR), '') FROM categories WHERE category_id IS NULL
UNION
SELECT 'components' AS table_name, 'duplicate_key' AS rule, coalesce(CAST(component_id AS VARCHAR), '') AS row_key FROM (SELECT DISTINCT * FROM components) GROUP BY component_id HAVING count(*) > 1
UNION
SELECT DISTINCT 'components', 'null_key', coalesce(CAST(component_id AS VARCHAR), '') FROM components WHERE component_id IS NULL
UNION
SELECT 'products' AS table_name, 'duplicate_key' AS rule, coalesce(CAST(product_id AS VARCHAR), '') AS row_key FROM (SELECT DISTINCT * FROM products) GROUP BY product_id HAVING count(*) > 1
UNION
SELECT DISTINCT 'products', 'null_key', coalesce(CAST(product_id AS VARCHAR), '') FROM products WHERE product_id IS NULL
UNION
SELECT 'product_composition' AS table_name, 'duplicate_key' AS rule, coalesce(CAST(composition_id AS VARCHAR), '') AS row_key FROM (SELECT DISTINCT * FROM product_composition) GROUP BY composition_id HAVING count(*) > 1
UNION
SELECT DISTINCT 'product_composition', 'null_key', coalesce(CAST(composition_id AS VARCHAR), '') FROM product_composition WHERE composition_id IS NULL
UNION
SELECT 'production_calendar' AS table_name, 'duplicate_key' AS rule, coalesce(strftime(calendar_date, '%Y-%m-%d'), '') AS row_key FROM (SELECT DISTINCT * FROM production_calendar) GROUP BY calendar_date HAVING count(*) > 1
UNION
SELECT DISTINCT 'production_calendar', 'null_key', coalesce(strftime(calendar_date, '%Y-%m-%d'), '') FROM production_calendar WHERE calendar_date IS NULL
UNION
SELECT 'customer_feed' AS table_name, 'duplicate_key' AS rule, coalesce(CAST(customer_id AS VARCHAR), '') AS row_key FROM (SELECT DISTINCT * FROM customer_feed) GROUP BY customer_id HAVING count(*) > 1
UNION
SELECT DISTINCT 'customer_feed', 'null_key', coalesce(CAST(customer_id AS VARCHAR), '') FROM customer_feed WHERE customer_id IS NULL
UNION
SELECT 'sales_orders' AS table_name, 'duplicate_key' AS rule, coalesce(CAST(order_id AS VARCHAR), '') AS row_key FROM (SELECT DISTINCT * FROM sales_orders) GROUP BY order_id HAVING count(*) > 1
UNION
SELECT DISTINCT 'sales_orders', 'null_key', coalesce(CAST(order_id AS VARCHAR), '') FROM sales_orders WHERE order_id IS NULL
UNION
SELECT 'order_details' AS table_name, 'duplicate_key' AS rule, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') AS row_key FROM (SELECT DISTINCT * FROM order_details) GROUP BY order_id, product_id HAVING count(*) > 1
UNION
SELECT DISTINCT 'order_details', 'null_key', coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') FROM order_details WHERE order_id IS NULL OR product_id IS NULL
UNION
SELECT 'payment_feed' AS table_name, 'duplicate_key' AS rule, coalesce(CAST(payment_event_id AS VARCHAR), '') AS row_key FROM (SELECT DISTINCT * FROM payment_feed) GROUP BY payment_event_id HAVING count(*) > 1
UNION
SELECT DISTINCT 'payment_feed', 'null_key', coalesce(CAST(payment_event_id AS VARCHAR), '') FROM payment_feed WHERE payment_event_id IS NULL
UNION
SELECT 'production_plan' AS table_name, 'duplicate_key' AS rule, coalesce(CAST(plan_id AS VARCHAR), '') AS row_key FROM (SELECT DISTINCT * FROM production_plan) GROUP BY plan_id HAVING count(*) > 1
UNION
SELECT DISTINCT 'production_plan', 'null_key', coalesce(CAST(plan_id AS VARCHAR), '') FROM production_plan WHERE plan_id IS NULL
UNION
SELECT 'production_orders' AS table_name, 'duplicate_key' AS rule, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(plan_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') AS row_key FROM (SELECT DISTINCT * FROM production_orders) GROUP BY order_id, plan_id, product_id HAVING count(*) > 1
UNION
SELECT DISTINCT 'production_orders', 'null_key', coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(plan_id AS VARCHAR), '') || '|' || coalesce(CAST(product_id AS VARCHAR), '') FROM production_orders WHERE order_id IS NULL OR plan_id IS NULL OR product_id IS NULL
UNION
SELECT 'plan_changes' AS table_name, 'duplicate_key' AS rule, coalesce(CAST(change_id AS VARCHAR), '') AS row_key FROM (SELECT DISTINCT * FROM plan_changes) GROUP BY change_id HAVING count(*) > 1
UNION
SELECT DISTINCT 'plan_changes', 'null_key', coalesce(CAST(change_id AS VARCHAR), '') FROM plan_changes WHERE change_id IS NULL
