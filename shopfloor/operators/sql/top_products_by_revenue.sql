WITH o AS (SELECT DISTINCT * FROM sales_orders),
     d AS (SELECT DISTINCT * FROM order_details),
     m AS (
       SELECT CAST(year(o.order_date) AS INTEGER) AS sales_year,
              CAST(month(o.order_date) AS INTEGER) AS sales_month,
              d.product_id,
              CAST(round(sum(d.quantity * d.unit_price * (1 - coalesce(d.discount, 0))), 2) AS DECIMAL(18,2)) AS revenue
       FROM d JOIN o ON d.order_id = o.order_id
       WHERE d.product_id IS NOT NULL AND o.order_date IS NOT NULL
         AND o.status IS NOT NULL AND o.status <> 'Cancelled'
       GROUP BY 1, 2, 3),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY sales_year, sales_month
                                             ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank
           FROM m)
SELECT sales_year, sales_month, rank, product_id, revenue FROM r WHERE rank <= 5
