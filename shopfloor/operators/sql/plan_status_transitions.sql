WITH ch AS (SELECT DISTINCT * FROM plan_changes)
SELECT change_id, plan_id, product_id, batch_size, old_status, new_status,
       CASE WHEN new_status = 'In Production' AND old_status IS NOT NULL AND old_status <> 'In Production' THEN 'start'
            ELSE 'complete' END AS transition
FROM ch
WHERE (new_status = 'In Production' AND old_status IS NOT NULL AND old_status <> 'In Production')
   OR (new_status = 'Completed' AND (old_status IS NULL OR old_status <> 'Completed'))
