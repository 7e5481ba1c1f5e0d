SELECT request_id, fields ->> 'title' AS title, (fields ->> 'start_date')::DATE AS start_date,
       (SELECT coalesce(max(task.id), 0) FROM task) + row_number() OVER (ORDER BY request_id) AS id
FROM {{parsed_requests}}
WHERE table_name = 'task' AND outcome = 'readable'
