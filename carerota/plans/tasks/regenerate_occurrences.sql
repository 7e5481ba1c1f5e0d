WITH due AS {{expand_recurrence}}
SELECT o.id AS stored_id, o.task_id, o.occurrence_date, o.status,
       CASE WHEN t.recurrence IN ('none', 'daily', 'weekly', 'monthly') AND t.start_date IS NOT NULL
                 AND o.status = 'Not Started' AND due.task_id IS NULL
            THEN 'deleted' ELSE 'kept' END AS action
FROM task_occurrence o
LEFT JOIN task t ON o.task_id = t.id
LEFT JOIN due ON due.task_id = o.task_id AND due.occurrence_date = o.occurrence_date
UNION ALL
SELECT NULL, task_id, occurrence_date, 'Not Started', 'inserted'
FROM due ANTI JOIN task_occurrence USING (task_id, occurrence_date)
