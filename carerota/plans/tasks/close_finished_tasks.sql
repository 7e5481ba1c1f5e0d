WITH finish AS (
    SELECT o.task_id, o.occurrence_date AS finished_on
    FROM task_occurrence o JOIN task t ON t.id = o.task_id
    WHERE o.status = 'Completed' AND o.occurrence_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o.task_id ORDER BY o.occurrence_date) = t.recurrence_count
)
SELECT 'task' AS table_name, id,
       CASE WHEN coalesce(recurrence_end_date, 'infinity') > finished_on THEN 'updated' ELSE 'kept' END AS action,
       CASE WHEN action = 'updated' THEN finished_on ELSE recurrence_end_date END AS end_date
FROM task LEFT JOIN finish ON task_id = id
UNION ALL
SELECT 'task_assignment', id,
       CASE WHEN assigned_from > finished_on THEN 'deleted'
            WHEN coalesce(assigned_to, 'infinity') > finished_on THEN 'updated' ELSE 'kept' END AS action,
       CASE action WHEN 'updated' THEN finished_on WHEN 'kept' THEN assigned_to END
FROM task_assignment LEFT JOIN finish USING (task_id)
UNION ALL
SELECT 'task_occurrence', id,
       CASE WHEN occurrence_date > finished_on AND status = 'Not Started' THEN 'deleted' ELSE 'kept' END, NULL
FROM task_occurrence LEFT JOIN finish USING (task_id)
