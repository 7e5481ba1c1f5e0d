SELECT id, task_id, occurrence_date, completed_at,
       (occurrence_date - timezone('UTC', completed_at)::DATE)::INT AS days_early
FROM task_occurrence
WHERE status = 'Completed' AND timezone('UTC', completed_at) < occurrence_date
