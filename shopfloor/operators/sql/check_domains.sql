SELECT 'customer_feed' AS table_name, 'domain:customer_type' AS rule, CAST(customer_id AS VARCHAR) AS row_key
FROM customer_feed WHERE customer_type NOT IN ('Private', 'Company')
UNION
SELECT 'sales_orders', 'domain:status', CAST(order_id AS VARCHAR)
FROM sales_orders WHERE status NOT IN ('Pending', 'In Production', 'Completed', 'Cancelled')
UNION
SELECT 'payment_feed', 'domain:payment_status', CAST(payment_event_id AS VARCHAR)
FROM payment_feed WHERE payment_status NOT IN ('Pending', 'Paid', 'Unpaid')
UNION
SELECT 'production_plan', 'domain:status', CAST(plan_id AS VARCHAR)
FROM production_plan WHERE status NOT IN ('Planned', 'In Production', 'Completed')
UNION
SELECT 'plan_changes', 'domain:old_status', CAST(change_id AS VARCHAR)
FROM plan_changes WHERE old_status NOT IN ('Planned', 'In Production', 'Completed')
UNION
SELECT 'plan_changes', 'domain:new_status', CAST(change_id AS VARCHAR)
FROM plan_changes WHERE new_status NOT IN ('Planned', 'In Production', 'Completed')
