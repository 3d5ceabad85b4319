WITH d AS (SELECT DISTINCT order_id, product_id FROM order_details WHERE product_id IS NOT NULL),
     n AS (SELECT product_id, count(*) AS sold FROM d GROUP BY product_id),
     p AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
           FROM d a JOIN d b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
     s AS (SELECT p.*, orders_together / (x.sold + y.sold - orders_together) AS similarity
           FROM p JOIN n x ON x.product_id = p.product_id JOIN n y ON y.product_id = companion_id),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id
                          ORDER BY similarity DESC, orders_together DESC, companion_id) AS INTEGER) AS rank FROM s)
SELECT product_id, rank, companion_id, orders_together, similarity FROM r WHERE rank <= 5
