-- The windows that assign_unowned_occurrences adds, without their random person.
WITH covering AS (
    SELECT task_id, assigned_from, coalesce(assigned_to, 'infinity') AS assigned_to
    FROM task_assignment
    WHERE person_id IS NOT NULL AND assigned_from <= coalesce(assigned_to, 'infinity')
), unowned AS (
    SELECT DISTINCT o.task_id, o.occurrence_date AS due, t.recurrence
    FROM task_occurrence o JOIN task t ON t.id = o.task_id
    WHERE o.assigned_person_id IS NULL AND o.occurrence_date IS NOT NULL
      AND NOT EXISTS (FROM covering c
                      WHERE c.task_id = o.task_id AND o.occurrence_date BETWEEN c.assigned_from AND c.assigned_to)
)
SELECT task_id, due AS assigned_from,
       least(due + CASE recurrence WHEN 'none' THEN 7 WHEN 'monthly' THEN 5 ELSE 0 END,
             (SELECT min(assigned_from) - 1 FROM covering c WHERE c.task_id = u.task_id AND c.assigned_from > u.due),
             (SELECT min(due) - 1 FROM unowned n WHERE n.task_id = u.task_id AND n.due > u.due)) AS assigned_to,
       (SELECT coalesce(max(id), 0) FROM task_assignment) + row_number() OVER (ORDER BY task_id, due) AS id
FROM unowned u
WHERE (SELECT count(*) FROM person) > (SELECT count(DISTINCT p.id)
                                       FROM task_assignment a JOIN person p ON p.id = a.person_id
                                       WHERE a.task_id = u.task_id AND a.assigned_from = u.due)
