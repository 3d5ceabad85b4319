SELECT DISTINCT 'products' AS table_name, 'foreign_key:category_id' AS rule, coalesce(CAST(c.product_id AS VARCHAR), '') AS row_key FROM products c WHERE c.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories p WHERE p.category_id = c.category_id)
UNION
SELECT DISTINCT 'product_composition' AS table_name, 'foreign_key:product_id' AS rule, coalesce(CAST(c.composition_id AS VARCHAR), '') AS row_key FROM product_composition c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
UNION
SELECT DISTINCT 'product_composition' AS table_name, 'foreign_key:component_id' AS rule, coalesce(CAST(c.composition_id AS VARCHAR), '') AS row_key FROM product_composition c WHERE c.component_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM components p WHERE p.component_id = c.component_id)
UNION
SELECT DISTINCT 'sales_orders' AS table_name, 'foreign_key:customer_id' AS rule, coalesce(CAST(c.order_id AS VARCHAR), '') AS row_key FROM sales_orders c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_feed p WHERE p.customer_id = c.customer_id)
UNION
SELECT DISTINCT 'order_details' AS table_name, 'foreign_key:order_id' AS rule, coalesce(CAST(c.order_id AS VARCHAR), '') || '|' || coalesce(CAST(c.product_id AS VARCHAR), '') AS row_key FROM order_details c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_orders p WHERE p.order_id = c.order_id)
UNION
SELECT DISTINCT 'order_details' AS table_name, 'foreign_key:product_id' AS rule, coalesce(CAST(c.order_id AS VARCHAR), '') || '|' || coalesce(CAST(c.product_id AS VARCHAR), '') AS row_key FROM order_details c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
UNION
SELECT DISTINCT 'payment_feed' AS table_name, 'foreign_key:order_id' AS rule, coalesce(CAST(c.payment_event_id AS VARCHAR), '') AS row_key FROM payment_feed c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_orders p WHERE p.order_id = c.order_id)
UNION
SELECT DISTINCT 'production_plan' AS table_name, 'foreign_key:product_id' AS rule, coalesce(CAST(c.plan_id AS VARCHAR), '') AS row_key FROM production_plan c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
UNION
SELECT DISTINCT 'production_orders' AS table_name, 'foreign_key:plan_id' AS rule, coalesce(CAST(c.order_id AS VARCHAR), '') || '|' || coalesce(CAST(c.plan_id AS VARCHAR), '') || '|' || coalesce(CAST(c.product_id AS VARCHAR), '') AS row_key FROM production_orders c WHERE c.plan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM production_plan p WHERE p.plan_id = c.plan_id)
UNION
SELECT DISTINCT 'plan_changes' AS table_name, 'foreign_key:plan_id' AS rule, coalesce(CAST(c.change_id AS VARCHAR), '') AS row_key FROM plan_changes c WHERE c.plan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM production_plan p WHERE p.plan_id = c.plan_id)
