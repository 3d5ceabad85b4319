WITH e AS (SELECT DISTINCT * FROM payment_feed),
     r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, payment_event_id DESC) AS n,
                  count(DISTINCT payment_event_id) OVER (PARTITION BY order_id) AS events
           FROM e)
SELECT order_id, payment_status, payment_method, changed_at, CAST(events AS BIGINT) AS events
FROM r WHERE n = 1
