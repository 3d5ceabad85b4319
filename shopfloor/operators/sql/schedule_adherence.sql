WITH r AS (SELECT plan_id, min(started_at) AS s, max(finished_at) AS f
           FROM (SELECT DISTINCT * FROM batch_runs) GROUP BY plan_id HAVING count(*) = count(finished_at))
SELECT product_id, CAST(year(out_date) AS INTEGER) AS due_year, CAST(month(out_date) AS INTEGER) AS due_month,
       count(*) AS batches, count(f) AS finished, count(*) FILTER (WHERE CAST(f AS DATE) <= out_date) AS on_time,
       avg(CAST(f AS DATE) - out_date) AS avg_delay_days,
       avg(CASE WHEN s <= f THEN epoch_us(f - s) / 3.6e9 END) AS avg_lead_hours
FROM production_plan p LEFT JOIN r ON r.plan_id = p.plan_id
WHERE product_id IS NOT NULL AND out_date IS NOT NULL
GROUP BY ALL
