WITH o AS (SELECT DISTINCT * FROM sales_orders),
     d AS (SELECT DISTINCT * FROM order_details),
     l AS (
       SELECT o.order_date, d.quantity * d.unit_price AS gross,
              d.quantity * d.unit_price * (1 - coalesce(d.discount, 0)) AS net,
              coalesce(d.discount, 0) AS disc
       FROM d JOIN o ON d.order_id = o.order_id
       WHERE o.order_date IS NOT NULL AND o.status IS NOT NULL AND o.status <> 'Cancelled'
         AND d.quantity IS NOT NULL AND d.unit_price IS NOT NULL)
SELECT CAST(year(order_date) AS INTEGER) AS sales_year,
       CAST(month(order_date) AS INTEGER) AS sales_month,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE disc <> 0) AS BIGINT) AS discounted_lines,
       CAST(round(sum(gross), 2) AS DECIMAL(18,2)) AS gross_amount,
       CAST(round(sum(net), 2) AS DECIMAL(18,2)) AS net_amount,
       CAST(round(sum(gross) - sum(net), 2) AS DECIMAL(18,2)) AS discount_amount
FROM l GROUP BY 1, 2
