SELECT task_occurrence.*, title, rank() OVER (ORDER BY occurrence_date DESC NULLS FIRST) AS position
FROM task_occurrence JOIN task ON task_id = task.id AND assigned_person_id = 3
