WITH o AS (SELECT DISTINCT order_id FROM sales_orders),
     d AS (SELECT DISTINCT * FROM order_details),
     t AS (
       SELECT order_id, count(*) AS line_count,
              sum(CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL
                       THEN quantity * unit_price * (1 - coalesce(discount, 0)) END) AS net,
              sum(CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL
                       THEN quantity * unit_price END) AS gross
       FROM d GROUP BY order_id)
SELECT o.order_id, CAST(coalesce(t.line_count, 0) AS BIGINT) AS line_count,
       CAST(coalesce(round(t.net, 2), 0) AS DECIMAL(18,2)) AS total_amount,
       CAST(coalesce(round(t.gross - t.net, 2), 0) AS DECIMAL(18,2)) AS discount_amount
FROM o LEFT JOIN t ON o.order_id = t.order_id
