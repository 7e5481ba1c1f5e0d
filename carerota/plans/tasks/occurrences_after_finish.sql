WITH finish AS (
    SELECT task_id, occurrence_date AS finished_on
    FROM task_occurrence JOIN task ON task.id = task_id
    WHERE status = 'Completed' AND occurrence_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY occurrence_date) = recurrence_count
)
SELECT id, task_id, occurrence_date, status, finished_on
FROM task_occurrence JOIN finish USING (task_id)
WHERE occurrence_date > finished_on
