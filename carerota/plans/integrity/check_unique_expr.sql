SELECT id, task_id, person_id, ifnull(assigned_from, '1900-01-01') AS effective_from,
       count(*) OVER (PARTITION BY task_id, person_id, effective_from) AS group_size
FROM task_assignment
WHERE task_id IS NOT NULL AND person_id IS NOT NULL
QUALIFY group_size > 1
