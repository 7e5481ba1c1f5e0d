SELECT o.id, o.task_id, o.occurrence_date, o.status, task.title,
       (DATE '2026-01-01' - o.occurrence_date)::INT AS days_overdue, responsible.person_id
FROM task_occurrence o
JOIN {{effective_assignee}} responsible ON responsible.id = o.id
LEFT JOIN task ON task.id = o.task_id
WHERE days_overdue > 0 AND o.status IS DISTINCT FROM 'Completed'
