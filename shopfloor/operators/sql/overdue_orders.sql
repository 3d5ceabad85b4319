SELECT DISTINCT order_id, customer_id, status, required_date,
       CAST(date_diff('day', CAST(required_date AS DATE), DATE '2026-01-01') AS INTEGER) AS days_overdue
FROM sales_orders
WHERE status IN ('Pending', 'In Production')
  AND required_date IS NOT NULL AND required_date < TIMESTAMP '2026-01-01 00:00:00'
