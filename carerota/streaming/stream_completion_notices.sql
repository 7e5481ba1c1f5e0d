SELECT o.id AS occurrence_id, o.task_id, o.occurrence_date, task.title
FROM task_occurrence o LEFT JOIN task ON task.id = o.task_id
WHERE o.id IN (SELECT u.occurrence_id FROM {{valid_updates}} u WHERE u.status = 'Completed')
