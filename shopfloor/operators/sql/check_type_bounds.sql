SELECT 'categories' AS table_name, 'length:category_name' AS rule, CAST(category_id AS VARCHAR) AS row_key FROM categories WHERE length(category_name) > 50
UNION SELECT 'categories', 'length:description', CAST(category_id AS VARCHAR) FROM categories WHERE length(description) > 500
UNION SELECT 'components', 'length:component_name', CAST(component_id AS VARCHAR) FROM components WHERE length(component_name) > 100
UNION SELECT 'products', 'length:product_name', CAST(product_id AS VARCHAR) FROM products WHERE length(product_name) > 100
UNION SELECT 'customer_feed', 'length:customer_type', CAST(customer_id AS VARCHAR) FROM customer_feed WHERE length(customer_type) > 20
UNION SELECT 'customer_feed', 'length:address', CAST(customer_id AS VARCHAR) FROM customer_feed WHERE length(address) > 100
UNION SELECT 'customer_feed', 'length:city', CAST(customer_id AS VARCHAR) FROM customer_feed WHERE length(city) > 50
UNION SELECT 'customer_feed', 'length:post_code', CAST(customer_id AS VARCHAR) FROM customer_feed WHERE length(post_code) > 10
UNION SELECT 'customer_feed', 'length:email', CAST(customer_id AS VARCHAR) FROM customer_feed WHERE length(email) > 100
UNION SELECT 'customer_feed', 'length:phone', CAST(customer_id AS VARCHAR) FROM customer_feed WHERE length(phone) > 20
UNION SELECT 'customer_feed', 'length:first_name', CAST(customer_id AS VARCHAR) FROM customer_feed WHERE length(first_name) > 50
UNION SELECT 'customer_feed', 'length:last_name', CAST(customer_id AS VARCHAR) FROM customer_feed WHERE length(last_name) > 50
UNION SELECT 'customer_feed', 'length:company_name', CAST(customer_id AS VARCHAR) FROM customer_feed WHERE length(company_name) > 100
UNION SELECT 'customer_feed', 'length:nip', CAST(customer_id AS VARCHAR) FROM customer_feed WHERE length(nip) > 15
UNION SELECT 'sales_orders', 'length:status', CAST(order_id AS VARCHAR) FROM sales_orders WHERE length(status) > 20
UNION SELECT 'payment_feed', 'length:payment_status', CAST(payment_event_id AS VARCHAR) FROM payment_feed WHERE length(payment_status) > 20
UNION SELECT 'payment_feed', 'length:payment_method', CAST(payment_event_id AS VARCHAR) FROM payment_feed WHERE length(payment_method) > 50
UNION SELECT 'production_plan', 'length:status', CAST(plan_id AS VARCHAR) FROM production_plan WHERE length(status) > 20
UNION SELECT 'production_calendar', 'length:day_of_week_name', strftime(calendar_date, '%Y-%m-%d') FROM production_calendar WHERE length(day_of_week_name) > 20
UNION SELECT 'production_calendar', 'length:description', strftime(calendar_date, '%Y-%m-%d') FROM production_calendar WHERE length(description) > 100
