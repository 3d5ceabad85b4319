WITH c AS (SELECT DISTINCT * FROM customer_feed),
     o AS (SELECT DISTINCT * FROM sales_orders),
     d AS (SELECT DISTINCT * FROM order_details),
     agg AS (
       SELECT c.customer_id,
              CAST(count(o.order_id) AS BIGINT) AS order_count,
              min(o.order_date) AS first_order_date,
              max(o.order_date) AS last_order_date,
              sum(d.quantity * d.unit_price * (1 - d.discount)) AS spent,
              sum(d.discount) AS disc_sum,
              count(d.discount) AS disc_n
       FROM c
       LEFT JOIN o ON c.customer_id = o.customer_id
       LEFT JOIN d ON o.order_id = d.order_id
       GROUP BY c.customer_id)
SELECT c.customer_id,
       CASE WHEN c.customer_type = 'Company' THEN c.company_name
            ELSE c.first_name || ' ' || c.last_name END AS customer_name,
       agg.order_count, agg.first_order_date, agg.last_order_date,
       CAST(coalesce(round(agg.spent, 2), 0) AS DECIMAL(18,2)) AS total_spent,
       CAST(CASE WHEN agg.disc_n > 0
                 THEN ((2 * CAST(agg.disc_sum * 10000 AS HUGEINT) + agg.disc_n) // (2 * agg.disc_n)) / 100
            END AS DECIMAL(5,2)) AS avg_discount_pct
FROM c JOIN agg ON c.customer_id = agg.customer_id
