SELECT id AS assignment_id, task_id, lag(person_id) OVER tenure AS from_person_id, person_id AS to_person_id,
       assigned_from AS handover_date, (assigned_from - lag(assigned_to) OVER tenure - 1)::INT AS gap_days
FROM task_assignment
WHERE task_id IS NOT NULL AND person_id IS NOT NULL AND assigned_from <= coalesce(assigned_to, assigned_from)
WINDOW tenure AS (PARTITION BY task_id ORDER BY assigned_from, id)
QUALIFY from_person_id <> to_person_id
