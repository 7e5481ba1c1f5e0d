WITH stored (table_name, task_id, day) AS (
    SELECT 'task', id, start_date FROM task
    UNION ALL SELECT 'task_assignment', task_id, assigned_from FROM task_assignment
    UNION ALL SELECT 'task_occurrence', task_id, occurrence_date FROM task_occurrence
)
SELECT table_name, coalesce(strftime(day, '%Y-%m'), 'unknown') AS month, count(*) AS row_count,
       count(DISTINCT task_id) AS tasks, min(day) AS first_date, max(day) AS last_date
FROM stored
GROUP BY ALL
