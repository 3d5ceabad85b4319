WITH d AS (SELECT DISTINCT * FROM order_details WHERE quantity IS NOT NULL)
SELECT order_id, product_id, quantity, discount AS old_discount,
       CAST(greatest(coalesce(discount, 0),
                     CASE WHEN quantity >= 200 THEN 0.15 WHEN quantity >= 50 THEN 0.10
                          WHEN quantity >= 20 THEN 0.05 ELSE 0.00 END) AS DECIMAL(3,2)) AS new_discount
FROM d
