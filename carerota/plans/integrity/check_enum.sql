SELECT 'task' AS table_name, id, recurrence AS value
FROM task
WHERE recurrence NOT IN ('none', 'daily', 'weekly', 'monthly')
UNION ALL
SELECT 'task_occurrence', id, status
FROM task_occurrence
WHERE status NOT IN ('Not Started', 'In Progress', 'Completed')
