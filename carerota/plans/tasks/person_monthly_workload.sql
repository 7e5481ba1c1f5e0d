SELECT person_id, strftime(o.occurrence_date, '%Y-%m') AS yearmonth,
       count(*) AS due,
       count(DISTINCT o.task_id) AS tasks,
       count(*) FILTER (status = 'Completed') AS completed,
       count(*) FILTER (status IS DISTINCT FROM 'Completed' AND o.occurrence_date < DATE '2026-01-01') AS overdue
FROM task_occurrence o JOIN {{effective_assignee}} USING (id)
WHERE person_id IS NOT NULL AND o.occurrence_date IS NOT NULL
GROUP BY ALL
