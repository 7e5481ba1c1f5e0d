SELECT task.id AS task_id,
       count(*) FILTER (status = 'Not Started') AS not_started,
       count(*) FILTER (status = 'In Progress') AS in_progress,
       count(*) FILTER (status = 'Completed') AS completed,
       coalesce(completed >= recurrence_count, false) AS finished
FROM task LEFT JOIN task_occurrence o ON o.task_id = task.id
GROUP BY task.id, recurrence_count
