WITH h AS (SELECT DISTINCT month(calendar_date) AS m, day(calendar_date) AS d
           FROM production_calendar WHERE description = 'Public holiday'),
     days AS (SELECT CAST(unnest(generate_series(DATE '2022-12-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS calendar_date)
SELECT days.calendar_date, dayname(days.calendar_date) AS day_of_week_name,
       (isodow(days.calendar_date) <= 5 AND h.m IS NULL) AS is_work_day,
       CASE WHEN h.m IS NOT NULL THEN 'Public holiday' END AS description
FROM days LEFT JOIN h ON month(days.calendar_date) = h.m AND day(days.calendar_date) = h.d
