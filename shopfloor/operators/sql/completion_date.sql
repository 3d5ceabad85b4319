WITH req AS (
       SELECT plan_id, start_date, CAST(date_diff('day', start_date, out_date) AS INTEGER) AS days_required
       FROM production_plan),
     wd AS (SELECT DISTINCT calendar_date FROM production_calendar WHERE is_work_day),
     ranked AS (
       SELECT req.plan_id, wd.calendar_date,
              row_number() OVER (PARTITION BY req.plan_id ORDER BY wd.calendar_date) AS n
       FROM req JOIN wd ON wd.calendar_date > req.start_date),
     hit AS (
       SELECT ranked.plan_id, ranked.calendar_date
       FROM ranked JOIN req ON ranked.plan_id = req.plan_id AND ranked.n = req.days_required)
SELECT req.plan_id, req.start_date, req.days_required,
       CAST(coalesce(hit.calendar_date, req.start_date + req.days_required) AS DATE) AS completion_date
FROM req LEFT JOIN hit ON req.plan_id = hit.plan_id
